SELECT file, channel, dtype, converted AS has_conversion,
       (row_number() OVER (PARTITION BY file ORDER BY channel))::INT AS sort_pos
FROM typed JOIN allow_list USING (channel)
