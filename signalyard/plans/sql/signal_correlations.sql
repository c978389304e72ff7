WITH per_second AS (
    SELECT vehicle, file, floor(t) AS whole_t, channel, arg_min(reading, t) AS reading
    FROM readings JOIN allow_list USING (channel)
    GROUP BY vehicle, file, whole_t, channel
)
SELECT vehicle, x.channel AS channel_a, y.channel AS channel_b, count(*) AS n_points,
       CASE WHEN min(x.reading) < max(x.reading) AND min(y.reading) < max(y.reading)
            THEN corr(x.reading, y.reading) END AS correlation
FROM per_second x JOIN per_second y USING (vehicle, file, whole_t)
WHERE x.channel < y.channel
GROUP BY vehicle, x.channel, y.channel
