WITH speeds AS (
    SELECT vehicle, micros, first(reading ORDER BY file, t) AS speed,
           (lead(micros) OVER (PARTITION BY vehicle ORDER BY micros) - micros) / 1e6 AS gap
    FROM dated_readings
    WHERE channel = 'Speed'
    GROUP BY vehicle, micros
)
SELECT vehicle, make_timestamp(micros)::DATE AS usage_day, sum(lasts) AS logged_seconds,
       sum(CASE WHEN speed > 0 THEN lasts ELSE 0 END) AS moving_seconds, sum(speed * lasts / 3600) AS distance_km,
       max(speed) AS max_speed
FROM (SELECT *, CASE WHEN gap <= 5 THEN gap ELSE 0 END AS lasts FROM speeds)
GROUP BY vehicle, usage_day
