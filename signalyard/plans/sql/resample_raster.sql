WITH held AS (
    SELECT file, channel, t, reading,
           lead(t) OVER (PARTITION BY file, channel ORDER BY t) AS next_t,
           max(t) OVER (PARTITION BY file, channel) AS last_t
    FROM readings JOIN allow_list USING (channel)
)
SELECT file, channel, grid_t, reading, t AS source_t
FROM (SELECT *, unnest(range(ceil(t)::BIGINT, ceil(t)::BIGINT + 12)) AS grid_t FROM held)
WHERE grid_t <= last_t AND grid_t - t <= 10 AND (next_t IS NULL OR grid_t < next_t)
