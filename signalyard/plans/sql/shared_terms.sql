-- The terms that the other statements build on; this text is put in front of each of them.
WITH
named AS (
    SELECT file, base_name, stem, string_split(stem, '_') AS fields, split_part(stem, '_', 1) AS vehicle,
           translate(stem, ' :', '__') || '.parquet' AS output_name
    FROM (
        SELECT file, string_split(file, '/')[-1] AS base_name, left(base_name, -4) AS stem
        FROM (SELECT file FROM recordings UNION SELECT file FROM channels UNION SELECT file FROM samples)
    )
),
typed AS (
    SELECT *,
           coalesce(kind IN ('u', 'i', 'f') AND conv_type IN (1, 7) AND a IS NOT NULL, false) AS converted,
           CASE WHEN kind = 'S' THEN 'string'
                WHEN kind NOT IN ('u', 'i', 'f') THEN NULL
                WHEN kind = 'f' OR (converted AND (a <> floor(a) OR b <> floor(b))) THEN 'double'
                WHEN (kind = 'u' AND bits < 32) OR (kind = 'i' AND bits <= 32) THEN 'int'
                ELSE 'bigint' END AS dtype
    FROM channels
),
logged AS (
    SELECT * FROM typed SEMI JOIN samples USING (file, channel) WHERE dtype IS NOT NULL
),
physical AS (
    SELECT s.file, s.channel, s.seq, s.t, s.raw_int, s.is_valid, c.kind, c.dtype,
           CASE WHEN c.dtype IN ('int', 'bigint') AND l.label IS NULL THEN
               CASE WHEN c.converted THEN (s.raw_int * c.a::HUGEINT + coalesce(c.b, 0)::HUGEINT)::BIGINT
                    ELSE s.raw_int END
           END AS value_int,
           CASE WHEN c.kind = 'f' THEN s.raw_float ELSE s.raw_int::DOUBLE END AS raw,
           CASE WHEN c.dtype = 'double' AND l.label IS NULL AND NOT isnan(raw) THEN
               CASE WHEN c.converted THEN raw * c.a + coalesce(c.b, 0) ELSE raw END
           END AS value_float,
           CASE WHEN c.kind = 'S' THEN rtrim(try(decode(s.raw_bytes)), chr(0)) ELSE l.label END AS value_text
    FROM (SELECT DISTINCT * FROM samples) s
    JOIN typed c ON c.file = s.file AND c.channel = s.channel AND c.dtype IS NOT NULL
    LEFT JOIN (SELECT * FROM value_labels JOIN typed USING (file, channel) WHERE converted AND conv_type = 7) l
        ON l.file = s.file AND l.channel = s.channel AND l.code = s.raw_int
),
numbered AS (
    SELECT *, coalesce(value_float, value_int::DOUBLE) AS number FROM physical
),
first_samples AS (
    SELECT * FROM numbered QUALIFY row_number() OVER (PARTITION BY file, channel, t ORDER BY seq) = 1
),
readings AS (
    SELECT file, vehicle, channel, t, number AS reading, raw_int, dtype
    FROM numbered JOIN named USING (file)
    WHERE is_valid AND isfinite(number)
    QUALIFY row_number() OVER (PARTITION BY file, channel, t ORDER BY seq) = 1
),
dated_readings AS (
    SELECT readings.*, start_time, epoch_us(start_time) + round(t * 1e6)::BIGINT AS micros
    FROM readings JOIN recordings USING (file)
),
instants AS (
    SELECT DISTINCT file, t FROM samples
),
dated_instants AS (
    SELECT file, vehicle, t, epoch_us(start_time) + round(t * 1e6)::BIGINT AS micros
    FROM instants JOIN recordings USING (file) JOIN named USING (file)
),
spans AS (
    SELECT file, vehicle, min(micros) AS begins, max(micros) AS ends FROM dated_instants GROUP BY ALL
),
steps AS (
    SELECT file, channel, lag(t) OVER (PARTITION BY file, channel ORDER BY t) AS start_t, t AS end_t,
           t - start_t AS step
    FROM (SELECT DISTINCT file, channel, t FROM samples)
    QUALIFY start_t IS NOT NULL
),
allow_list AS (
    SELECT channel FROM watch_list WHERE allowed
)
