SELECT file, t, row_number() OVER (PARTITION BY file ORDER BY t) - 1 AS row_no, count(DISTINCT channel) AS n_channels
FROM samples
GROUP BY file, t
