WITH lists AS (
    SELECT file,
           (SELECT coalesce(list(channel ORDER BY list_pos, channel), []) FROM watch_list) AS wanted,
           (SELECT coalesce(list(channel), []) FROM channels c WHERE c.file = r.file) AS declared
    FROM recordings r
)
SELECT file, len(wanted) AS n_wanted, len(present) AS n_present, len(missing) AS n_missing, present, missing
FROM (
    SELECT *, [x FOR x IN wanted IF list_contains(declared, x)] AS present,
           [x FOR x IN wanted IF NOT list_contains(declared, x)] AS missing
    FROM lists
)
