SELECT file, channel, t, seq, raw_int, raw_float, raw_bytes, is_valid,
       count(*) OVER (PARTITION BY file, channel, t) - 1 AS n_dropped
FROM (SELECT DISTINCT * FROM samples)
QUALIFY row_number() OVER (PARTITION BY file, channel, t ORDER BY seq) = 1
