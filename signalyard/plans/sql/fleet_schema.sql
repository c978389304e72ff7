WITH merged AS (
    SELECT channel, min(ordinal) AS ordinal, count(*) AS n_recordings, list(DISTINCT dtype) AS types,
           translate(channel, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM logged
    GROUP BY channel
)
SELECT channel, (row_number() OVER (ORDER BY ordinal, channel))::INT AS col_pos, seen_types[-1] AS merged_type,
       seen_types, n_recordings,
       count(*) OVER (PARTITION BY folded) > 1
           OR folded IN ('vin', 'ringbuffer', 'fileindex', 'timestamp', 't') AS case_clash
FROM (SELECT *, [x FOR x IN ['int', 'bigint', 'double', 'string'] IF list_contains(types, x)] AS seen_types FROM merged)
