WITH marked AS (
    SELECT *, coalesce(lag(reading) OVER series > -3 OR t - lag(t) OVER series > 1, true) AS opens
    FROM readings
    WHERE channel = 'AccelX'
    WINDOW series AS (PARTITION BY file ORDER BY t)
),
braking AS (
    SELECT file, min(t) AS start_t, max(t) AS end_t, min(reading) AS peak_accel
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY file ORDER BY t) AS n FROM marked WHERE reading <= -3)
    GROUP BY file, n
    HAVING count(*) >= 2
)
SELECT *,
       (SELECT arg_max(reading, t) FROM readings r
        WHERE r.file = e.file AND channel = 'Speed' AND t <= start_t AND start_t - t <= 2) AS speed_before,
       (SELECT max(reading) FROM readings r
        WHERE r.file = e.file AND channel = 'Brake' AND t BETWEEN start_t AND end_t) AS max_brake
FROM braking e
