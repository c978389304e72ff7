SELECT vehicle, channel, make_timestamp(micros) AS abs_time,
       first(reading ORDER BY start_time, file, t) AS reading,
       first(file ORDER BY start_time, file, t) AS file,
       count(DISTINCT file) AS n_files
FROM dated_readings JOIN allow_list USING (channel)
GROUP BY vehicle, channel, micros
