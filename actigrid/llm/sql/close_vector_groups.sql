-- Every vector against every other of its label, in DuckDB's dialect.
WITH RECURSIVE linkable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_count(embedding) = len(embedding)
        AND list_bool_and([isfinite(entry) FOR entry IN embedding])
        AND list_bool_or([entry <> 0 FOR entry IN embedding])
),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM linkable a JOIN linkable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
        THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END
),
reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT l.vec_id, r.other FROM links l JOIN reached r ON r.vec_id = l.other
    WHERE r.other < l.vec_id
)
SELECT
    vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reached r GROUP BY vec_id
