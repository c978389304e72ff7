SELECT file, base_name, vehicle AS VIN, fields[2] AS RINGBUFFER, fields[3] AS FILEINDEX,
       date_trunc('millisecond', started) AS "TIMESTAMP",
       CASE WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d')
            THEN try_strptime(stamp, '%Y-%m-%d_%H-%M-%S') END AS name_time,
       output_name, car,
       concat_ws(' ', car, strftime(started, '%Y-%m-%d %H:%M:%S.%f'), base_name) AS recording_key
FROM (
    SELECT *, make_timestamp(epoch_us(start_time)) AS started, fields[4] || '_' || fields[5] AS stamp,
           nullif(regexp_extract(header_comment, 'Car: \[([^\]]*)\]', 1), '') AS car
    FROM recordings JOIN named USING (file)
)
