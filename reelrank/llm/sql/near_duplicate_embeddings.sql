-- What near_duplicate_embeddings returns when its index finds every link.
WITH RECURSIVE comparable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda entry: isfinite(entry))) = len(embedding)
      AND len(list_filter(embedding, lambda entry: entry != 0)) > 0
),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS partner
    FROM comparable a JOIN comparable b ON a.label = b.label AND len(a.vector) = len(b.vector)
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
),
reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, partner FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id,
       vec_id = min(other) AS kept
FROM reached
GROUP BY vec_id
