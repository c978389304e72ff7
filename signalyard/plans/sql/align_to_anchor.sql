SELECT file, t,
       max(number) FILTER (channel = 'Speed') AS Speed,
       max(number) FILTER (channel = 'Cruise') AS Cruise,
       max(number) FILTER (channel = 'AccelX') AS AccelX,
       max(number) FILTER (channel = 'Rpm') AS Rpm,
       max(number) FILTER (channel = 'OilTemp') AS OilTemp
FROM first_samples
GROUP BY file, t
HAVING bool_or(channel = 'Speed')
