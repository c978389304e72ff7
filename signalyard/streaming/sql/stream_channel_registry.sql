SELECT vehicle, channel, count(DISTINCT file) AS n_recordings,
       make_timestamp(epoch_us(min(start_time))) AS first_seen, make_timestamp(epoch_us(max(start_time))) AS last_seen,
       last(file ORDER BY start_time, file) AS last_file, last(dtype ORDER BY start_time, file) AS last_type
FROM typed JOIN recordings USING (file) JOIN named USING (file)
GROUP BY vehicle, channel
