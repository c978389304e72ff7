SELECT file, channel, floor(floor(t) / 10)::BIGINT * 10 AS bucket_t, count(*) AS n_readings,
       min(reading) AS min_value, max(reading) AS max_value, avg(reading) AS mean_value,
       arg_min(reading, t) AS open_value, arg_max(reading, t) AS close_value
FROM readings
GROUP BY ALL
