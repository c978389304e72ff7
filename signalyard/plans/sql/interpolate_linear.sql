WITH known AS (
    SELECT file, channel, t, number FROM first_samples WHERE isfinite(number)
),
filled AS (
    SELECT i.file, i.t, i.channel,
           coalesce(p.number + (n.number - p.number) * (i.t - p.t) / (n.t - p.t), p.number) AS number
    FROM (SELECT *, unnest(['Speed', 'Altitude', 'GearboxTemp']) AS channel FROM instants) i
    ASOF LEFT JOIN known p ON p.file = i.file AND p.channel = i.channel AND p.t <= i.t
    ASOF LEFT JOIN known n ON n.file = i.file AND n.channel = i.channel AND n.t > i.t
)
SELECT file, t,
       max(number) FILTER (channel = 'Speed') AS Speed,
       max(number) FILTER (channel = 'Altitude') AS Altitude,
       max(number) FILTER (channel = 'GearboxTemp') AS GearboxTemp
FROM filled
GROUP BY file, t
