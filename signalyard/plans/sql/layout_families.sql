WITH RECURSIVE sets AS (
    SELECT file, list(DISTINCT channel ORDER BY channel) AS names FROM channels GROUP BY file
),
layouts AS (
    SELECT names, min(file) AS layout FROM sets GROUP BY names
),
members AS (
    SELECT layout, len(names) AS size, unnest(names) AS channel FROM layouts
),
links AS (
    SELECT x.layout AS here, y.layout AS there
    FROM members x JOIN members y USING (channel)
    GROUP BY x.layout, y.layout, x.size, y.size
    HAVING 100 * count(*) >= 95 * (x.size + y.size - count(*))
),
reach (here, there) AS (
    FROM links UNION SELECT reach.here, links.there FROM reach JOIN links ON links.here = reach.there
)
SELECT file, family, count(*) OVER (PARTITION BY family) AS n_files,
       count(DISTINCT layout) OVER (PARTITION BY family) AS n_layouts
FROM sets
JOIN layouts USING (names)
JOIN (SELECT here AS layout, min(there) AS family FROM reach GROUP BY here) USING (layout)
