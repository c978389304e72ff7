WITH wide AS (
    SELECT file, 0 AS section, unnest([1, 2, 3, 4, 5]) AS ordinal, NULL AS channel, 0 AS half,
           unnest(['VIN', 'RINGBUFFER', 'FILEINDEX', 'TIMESTAMP', 't']) AS column_name,
           unnest(['string', 'string', 'string', 'timestamp', 'double']) AS dtype
    FROM (SELECT DISTINCT file FROM logged)
    UNION ALL
    SELECT file, 1, ordinal, channel, 0, channel, dtype
    FROM logged c
    WHERE NOT (converted AND conv_type = 7)
       OR EXISTS (FROM first_samples s WHERE s.file = c.file AND s.channel = c.channel AND number IS NOT NULL)
    UNION ALL
    SELECT file, 1, ordinal, channel, 1, channel || '__text', 'string' FROM logged WHERE converted AND conv_type = 7
),
placed AS (
    SELECT *, (row_number() OVER (PARTITION BY file ORDER BY section, ordinal, channel, half))::INT AS col_pos,
           translate(column_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM wide
)
SELECT file, col_pos, column_name, channel, dtype, section = 1 AS is_nullable,
       col_pos > min(col_pos) OVER (PARTITION BY file, folded) AS clashes
FROM placed
