SELECT path, folder, base_name, regexp_extract(base_name, '^[^._]*') AS vehicle_id, length,
       make_timestamp(epoch_us(modification_time)) AS modification_time,
       count(*) OVER (PARTITION BY folder) AS n_in_folder
FROM (
    SELECT *, regexp_extract(path, '(?s)^(.*)/', 1) AS folder, string_split(path, '/')[-1] AS base_name
    FROM landing_files
    WHERE ends_with(path, '.mf4')
)
