WITH markers AS (
    SELECT file, t, value_text, vehicle, micros
    FROM first_samples JOIN dated_instants USING (file, t)
    WHERE channel = 'Marker' AND kind = 'S'
),
speeds AS (
    SELECT vehicle, micros, first(reading ORDER BY file, t) AS speed
    FROM dated_readings
    WHERE channel = 'Speed'
    GROUP BY vehicle, micros
)
SELECT file, t, value_text AS marker, make_timestamp(m.micros) AS abs_time, count(speed) AS n_readings,
       min(speed) AS min_speed, max(speed) AS max_speed, avg(speed) AS mean_speed
FROM markers m
LEFT JOIN speeds s ON s.vehicle = m.vehicle AND s.micros BETWEEN m.micros - 5000000 AND m.micros + 5000000
GROUP BY file, t, value_text, m.micros
