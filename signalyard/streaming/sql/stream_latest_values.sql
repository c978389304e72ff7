SELECT vehicle, channel, make_timestamp(micros) AS abs_time, reading, file
FROM dated_readings JOIN watch_list USING (channel)
QUALIFY row_number() OVER (PARTITION BY vehicle, channel ORDER BY micros DESC, file DESC, t DESC) = 1
