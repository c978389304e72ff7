WITH RECURSIVE positions AS (
    SELECT vehicle, file, t, max(reading) FILTER (channel = 'Latitude') AS lat,
           max(reading) FILTER (channel = 'Longitude') AS lon
    FROM readings
    WHERE channel IN ('Latitude', 'Longitude')
    GROUP BY vehicle, file, t
    HAVING count(*) = 2
),
stops AS (
    SELECT p.*, [floor(lat * 1000)::BIGINT, floor(lon * 1000)::BIGINT] AS cell
    FROM positions p ASOF JOIN (FROM readings WHERE channel = 'Speed') s ON s.file = p.file AND s.t <= p.t
    WHERE p.t - s.t <= 2 AND s.reading < 1
),
links AS (
    SELECT * FROM (
        SELECT cell AS here, unnest([[cell[1] + n // 3 - 1, cell[2] + n % 3 - 1] FOR n IN range(9)]) AS there
        FROM (SELECT DISTINCT cell FROM stops)
    ) SEMI JOIN stops ON cell = there
),
reach (here, there) AS (
    FROM links UNION SELECT reach.here, links.there FROM reach JOIN links ON links.here = reach.there
)
SELECT site[1] AS lat_cell, site[2] AS lon_cell, count(DISTINCT cell) AS n_cells, count(*) AS n_points,
       count(DISTINCT vehicle) AS n_vehicles, avg(lat) AS latitude, avg(lon) AS longitude
FROM stops JOIN (SELECT here AS cell, min(there) AS site FROM reach GROUP BY here) USING (cell)
GROUP BY site
