WITH points AS (
    SELECT vehicle, file, t,
           floor(max(reading) FILTER (channel = 'Latitude') * 1000)::BIGINT AS lat_cell,
           floor(max(reading) FILTER (channel = 'Longitude') * 1000)::BIGINT AS lon_cell,
           max(reading) FILTER (channel = 'Grade') AS grade
    FROM readings
    WHERE channel IN ('Latitude', 'Longitude', 'Grade')
    GROUP BY vehicle, file, t
    HAVING count(*) = 3
)
SELECT lat_cell, lon_cell, count(*) AS n_points, count(DISTINCT p.vehicle) AS n_vehicles,
       median(grade) AS median_grade, avg(s.reading) FILTER (p.t - s.t <= 2) AS mean_speed
FROM points p ASOF LEFT JOIN (FROM readings WHERE channel = 'Speed') s ON s.file = p.file AND s.t <= p.t
GROUP BY lat_cell, lon_cell
