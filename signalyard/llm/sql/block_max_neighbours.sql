WITH terms AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS term, CAST(floor(1024 * CAST(unnest(embedding) AS DOUBLE)) AS BIGINT) AS weight
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, d.vec_id, CAST(sum(q.weight * d.weight) AS BIGINT) AS score
    FROM terms q JOIN terms d ON q.term = d.term AND q.vec_id <> d.vec_id
    WHERE q.vec_id % 100 = 0
    GROUP BY q.vec_id, d.vec_id
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
