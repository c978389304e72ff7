SELECT file, 'no_header' AS problem, 1::BIGINT AS n_cases
FROM (SELECT file FROM channels UNION SELECT file FROM value_labels UNION SELECT file FROM samples
      EXCEPT SELECT file FROM recordings)
UNION ALL
SELECT file, 'no_channels', 1 FROM (SELECT file FROM recordings EXCEPT SELECT file FROM channels)
UNION ALL
SELECT file, 'no_samples', 1 FROM (SELECT file FROM channels EXCEPT SELECT file FROM samples)
UNION ALL
SELECT file, 'undeclared_channel', count(DISTINCT channel)
FROM samples ANTI JOIN channels USING (file, channel)
GROUP BY file
UNION ALL
SELECT file, 'stray_label', count(*)
FROM value_labels ANTI JOIN (FROM channels WHERE conv_type = 7) USING (file, channel)
GROUP BY file
UNION ALL
SELECT file, 'missing_raw', count(DISTINCT (channel, seq))
FROM samples JOIN channels USING (file, channel)
WHERE CASE WHEN kind IN ('u', 'i') THEN raw_int IS NULL WHEN kind = 'f' THEN raw_float IS NULL
           ELSE raw_bytes IS NULL END
GROUP BY file
