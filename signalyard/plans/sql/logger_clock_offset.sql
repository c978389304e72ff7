WITH points AS (
    SELECT file,
           sum(reading * CASE channel WHEN 'ClockHour' THEN 3600 WHEN 'ClockOffset' THEN -3600
                                      WHEN 'ClockMinute' THEN 60 ELSE 1 END)
               - (micros % 86400000000) / 1e6 AS ahead
    FROM dated_readings
    WHERE channel IN ('ClockHour', 'ClockMinute', 'ClockSecond', 'ClockOffset')
    GROUP BY file, t, micros
    HAVING count(*) = 4
)
SELECT file, count(*) AS n_points, min(wrapped) AS min_offset, median(wrapped) AS median_offset,
       max(wrapped) AS max_offset
FROM (SELECT file, ahead - 86400 * floor((ahead + 43200) / 86400) AS wrapped FROM points)
GROUP BY file
