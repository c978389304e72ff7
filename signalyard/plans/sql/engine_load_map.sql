WITH rpm AS (
    SELECT *, lead(t) OVER (PARTITION BY file ORDER BY t) - t AS gap FROM readings WHERE channel = 'Rpm'
),
cells AS (
    SELECT rpm.vehicle, floor(rpm.reading / 100)::BIGINT * 100 AS rpm_bin,
           floor(torque.reading / 200)::BIGINT * 200 AS torque_bin, count(*) AS n_points,
           sum(CASE WHEN gap <= 5 THEN gap ELSE 0 END) AS dwell_seconds
    FROM rpm
    ASOF JOIN (FROM readings WHERE channel = 'Torque') torque ON torque.file = rpm.file AND torque.t <= rpm.t
    WHERE rpm.t - torque.t <= 2
    GROUP BY ALL
)
SELECT *, dwell_seconds / nullif(sum(dwell_seconds) OVER (PARTITION BY vehicle), 0) AS dwell_share FROM cells
