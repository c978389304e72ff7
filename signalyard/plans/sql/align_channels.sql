SELECT file, vehicle AS VIN, fields[2] AS RINGBUFFER, fields[3] AS FILEINDEX,
       date_trunc('millisecond', make_timestamp(epoch_us(start_time))) AS "TIMESTAMP", t,
       max(number) FILTER (channel = 'Speed') AS Speed,
       max(number) FILTER (channel = 'Cruise') AS Cruise,
       max(number) FILTER (channel = 'OilTemp') AS OilTemp,
       max(number) FILTER (channel = 'Pedal') AS Pedal,
       max(value_text) FILTER (channel = 'Pedal') AS Pedal__text
FROM first_samples JOIN recordings USING (file) JOIN named USING (file)
WHERE channel IN ('Speed', 'Cruise', 'OilTemp', 'Pedal') AND len(fields) >= 3
GROUP BY ALL
