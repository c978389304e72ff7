WITH known AS (
    SELECT * FROM first_samples
    WHERE CASE WHEN channel = 'Marker' THEN value_text IS NOT NULL ELSE isfinite(number) END
),
grid AS (
    SELECT file, t, unnest(['Speed', 'Cruise', 'OilTemp', 'Pedal', 'Marker']) AS channel
    FROM (SELECT DISTINCT file, t FROM first_samples WHERE channel IN ('Speed', 'Cruise', 'OilTemp', 'Pedal', 'Marker'))
),
filled AS (
    SELECT g.file, g.t, g.channel, coalesce(p.value_text, n.value_text) AS value_text,
           coalesce(CASE WHEN p.dtype = 'double' THEN p.number + (n.number - p.number) * (g.t - p.t) / (n.t - p.t) END,
                    p.number, n.number) AS number
    FROM grid g
    ASOF LEFT JOIN known p ON p.file = g.file AND p.channel = g.channel AND p.t <= g.t
    ASOF LEFT JOIN known n ON n.file = g.file AND n.channel = g.channel AND n.t > g.t
)
SELECT file, t, t - min(t) OVER (PARTITION BY file) AS t_rel,
       max(number) FILTER (channel = 'Speed') AS Speed,
       max(number) FILTER (channel = 'Cruise') AS Cruise,
       max(number) FILTER (channel = 'OilTemp') AS OilTemp,
       max(number) FILTER (channel = 'Pedal') AS Pedal,
       max(value_text) FILTER (channel = 'Marker') AS Marker
FROM filled
GROUP BY file, t
