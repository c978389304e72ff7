WITH accel AS (
    FROM readings WHERE channel = 'AccelX'
),
grid AS (
    SELECT *, unnest(range(64)) AS j
    FROM (SELECT DISTINCT vehicle, file, floor(t / 16) AS k FROM accel)
),
held AS (
    SELECT g.*, reading
    FROM grid g ASOF JOIN accel r ON r.file = g.file AND r.t <= 16 * g.k + g.j / 4
    WHERE 16 * g.k + g.j / 4 - r.t <= 1
),
powers AS (
    SELECT vehicle, m,
           (pow(sum(reading * cos(2 * pi() * j * m / 64)), 2)
            + pow(sum(reading * sin(2 * pi() * j * m / 64)), 2)) / 4096 AS power
    FROM (SELECT *, unnest(range(1, 33)) AS m FROM held)
    GROUP BY vehicle, file, k, m
    HAVING count(*) = 64
)
SELECT vehicle, m::INT AS freq_bin, m / 16 AS frequency_hz, count(*) AS n_windows, avg(power) AS mean_power
FROM powers
GROUP BY vehicle, m
