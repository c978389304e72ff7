SELECT file, channel, t,
       date_trunc('millisecond', make_timestamp(epoch_us(start_time) + round(t * 1e6)::BIGINT)) AS abs_time,
       regexp_extract(base_name, '^[^._]*') AS vehicle_id, base_name AS source_file,
       number AS value_number, value_text
FROM numbered JOIN allow_list USING (channel) JOIN recordings USING (file) JOIN named USING (file)
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY file, channel, t ORDER BY seq) = 1
