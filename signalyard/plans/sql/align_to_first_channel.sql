SELECT file, t, anchor,
       max(number) FILTER (channel = 'Speed') AS Speed,
       max(number) FILTER (channel = 'Cruise') AS Cruise,
       max(number) FILTER (channel = 'AccelX') AS AccelX,
       max(number) FILTER (channel = 'Rpm') AS Rpm,
       max(number) FILTER (channel = 'OilTemp') AS OilTemp
FROM first_samples
JOIN (SELECT file, first(channel ORDER BY ordinal, channel) AS anchor FROM logged GROUP BY file) USING (file)
GROUP BY file, t, anchor
HAVING bool_or(channel = anchor)
