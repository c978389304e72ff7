SELECT vehicle, channel, date_trunc('minute', make_timestamp(micros)) AS minute_start, count(*) AS n_readings,
       min(reading) AS min_value, max(reading) AS max_value, avg(reading) AS mean_value
FROM dated_readings JOIN allow_list USING (channel)
GROUP BY ALL
