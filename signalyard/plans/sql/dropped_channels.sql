SELECT file, channel, CASE WHEN dtype IS NULL THEN 'unsupported' ELSE 'empty' END AS reason, kind, ordinal,
       count(DISTINCT seq) AS n_samples
FROM typed LEFT JOIN samples USING (file, channel)
GROUP BY file, channel, dtype, kind, ordinal
HAVING dtype IS NULL OR count(seq) = 0
