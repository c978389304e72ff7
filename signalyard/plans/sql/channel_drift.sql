WITH pairs AS (
    SELECT file, lag(file) OVER (PARTITION BY vehicle, fields[2] ORDER BY start_time, file) AS previous_file
    FROM recordings JOIN named USING (file)
    QUALIFY previous_file IS NOT NULL
)
SELECT file, channel, previous_file,
       CASE WHEN o.kind IS NULL THEN 'added' WHEN n.kind IS NULL THEN 'removed' ELSE 'redefined' END AS drift,
       o.dtype AS old_type, n.dtype AS new_type
FROM (SELECT p.*, c.* EXCLUDE (file) FROM pairs p JOIN typed c ON c.file = p.previous_file) o
FULL JOIN (FROM pairs JOIN typed USING (file)) n USING (file, previous_file, channel)
WHERE (o.kind, o.bits, o.conv_type, o.a, o.b) IS DISTINCT FROM (n.kind, n.bits, n.conv_type, n.a, n.b)
