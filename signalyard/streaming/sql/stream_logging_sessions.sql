WITH moments AS (
    SELECT vehicle, micros, min(file) AS min_file, max(file) AS max_file,
           coalesce(micros - lag(micros) OVER (PARTITION BY vehicle ORDER BY micros) >= 60000000, true) AS opens
    FROM dated_instants
    GROUP BY vehicle, micros
)
SELECT vehicle, make_timestamp(min(micros)) AS session_start, make_timestamp(max(micros)) AS session_end,
       min(min_file) AS min_file, max(max_file) AS max_file
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY vehicle ORDER BY micros) AS n FROM moments)
GROUP BY vehicle, n
