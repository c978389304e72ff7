SELECT r.file, count(c.channel) AS n_channels, count(DISTINCT c.group_id) AS n_groups,
       count(c.dtype) AS n_supported, count(l.channel) AS n_logged
FROM recordings r
LEFT JOIN typed c ON c.file = r.file
LEFT JOIN logged l ON l.file = c.file AND l.channel = c.channel
GROUP BY r.file
