SELECT file, channel, t, value_text, value_number,
       count(value_number) OVER (PARTITION BY file, channel) > 0 AS has_numeric_half
FROM (
    SELECT *, try_cast(trim(value_text) AS DOUBLE) AS parsed,
           CASE WHEN regexp_full_match(value_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                     AND isfinite(parsed) THEN parsed END AS value_number
    FROM first_samples
    WHERE kind = 'S'
)
