SELECT file, channel, count(*) AS n_samples, sum(n_rows - 1)::BIGINT AS n_copies,
       count(*) - count(DISTINCT t) AS n_same_instant, count(*) FILTER (NOT is_valid) AS n_invalid,
       count(*) FILTER (isnan(raw_float)) AS n_nan, count(*) FILTER (t < previous_t) AS n_backward
FROM (
    SELECT *, lag(t) OVER (PARTITION BY file, channel ORDER BY seq) AS previous_t
    FROM (SELECT *, count(*) AS n_rows FROM samples GROUP BY ALL)
)
GROUP BY file, channel
