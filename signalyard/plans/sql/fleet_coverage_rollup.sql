WITH wanted AS (
    SELECT file, vehicle AS v, strftime(make_timestamp(epoch_us(start_time)), '%Y-%m') AS m,
           unnest((SELECT list(channel) FROM watch_list)) AS channel
    FROM recordings JOIN named USING (file)
)
SELECT channel, CASE grouping(v, m) WHEN 0 THEN 'vehicle_month' WHEN 1 THEN 'vehicle' ELSE 'fleet' END AS grain,
       coalesce(v, '*') AS vehicle, coalesce(m, '*') AS start_month, count(*) AS n_recordings,
       count(kind) AS n_declared, count(usable) AS n_usable, count(usable) / count(*) AS usable_share
FROM wanted
LEFT JOIN channels USING (file, channel)
LEFT JOIN (SELECT DISTINCT file, channel, true AS usable FROM readings) USING (file, channel)
GROUP BY GROUPING SETS ((channel, v, m), (channel, v), (channel))
