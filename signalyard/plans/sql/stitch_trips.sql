WITH marked AS (
    SELECT *, coalesce(begins - max(ends) OVER earlier > 120000000, true) AS opens
    FROM spans
    WINDOW earlier AS (PARTITION BY vehicle ORDER BY begins, file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT vehicle, make_timestamp(min(begins)) AS trip_start, make_timestamp(max(ends)) AS trip_end,
       count(*) AS n_recordings, min(file) FILTER (opens) AS first_file
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY vehicle ORDER BY begins, file) AS trip FROM marked)
GROUP BY vehicle, trip
