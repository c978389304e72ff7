SELECT path, output_name,
       count(*) OVER (PARTITION BY content) AS n_same_content,
       count(*) OVER (PARTITION BY output_name) AS n_same_name,
       first_value(path) OVER (PARTITION BY content ORDER BY modification_time, path) AS original_path,
       count(*) OVER (PARTITION BY output_name, content) < n_same_name AS name_conflict
FROM (
    SELECT *, translate(left(string_split(path, '/')[-1], -4), ' :', '__') || '.parquet' AS output_name
    FROM landing_files
    WHERE ends_with(path, '.mf4') AND octet_length(content) > 0
)
QUALIFY n_same_content > 1 OR n_same_name > 1
