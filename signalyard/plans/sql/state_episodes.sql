WITH marked AS (
    SELECT *, CASE WHEN t - lag(t) OVER series <= 10 THEN lag(reading) OVER series END AS previous_value
    FROM readings
    WHERE channel IN ('Cruise', 'Gear', 'BrakeSwitch', 'LookAhead')
    WINDOW series AS (PARTITION BY file, channel ORDER BY t)
),
episodes AS (
    SELECT file, channel, min(t) AS start_t, max(t) AS end_t, count(*) AS n_readings, min(reading) AS state_value,
           first(raw_int ORDER BY t) AS code, first(previous_value ORDER BY t) AS previous_value
    FROM (
        SELECT *, sum((previous_value IS DISTINCT FROM reading)::INT) OVER (PARTITION BY file, channel ORDER BY t) AS n
        FROM marked
    )
    GROUP BY file, channel, n
)
SELECT file, channel, start_t, end_t, n_readings, state_value, label AS state_label, previous_value
FROM episodes LEFT JOIN value_labels USING (file, channel, code)
