SELECT file, vehicle, ring_buffer, lag(file) OVER logger AS previous_file,
       lag(file_index) OVER logger + 1 AS first_missing, file_index - first_missing AS n_missing
FROM (
    SELECT *, fields[2] AS ring_buffer, try_cast(ltrim(fields[3], 'F') AS BIGINT) AS file_index
    FROM recordings JOIN named USING (file)
    WHERE regexp_full_match(fields[3], 'F?[0-9]{1,9}')
)
WINDOW logger AS (PARTITION BY vehicle, ring_buffer ORDER BY start_time, file)
QUALIFY n_missing > 0
