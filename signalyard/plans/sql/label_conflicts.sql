SELECT channel, code, label, count(DISTINCT file) AS n_files, min(file) AS first_file,
       row_number() OVER (PARTITION BY channel, code ORDER BY count(DISTINCT file) DESC, label) = 1 AS is_usual
FROM value_labels
GROUP BY channel, code, label
QUALIFY count(*) OVER (PARTITION BY channel, code) > 1
