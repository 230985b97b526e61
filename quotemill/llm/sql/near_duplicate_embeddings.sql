WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(value), false) FOR value IN embedding])
        AND list_bool_or([value <> 0 FOR value IN embedding])
),
links AS (
    SELECT ours.vec_id, theirs.vec_id AS other
    FROM usable AS ours
    JOIN usable AS theirs ON ours.label = theirs.label AND ours.vec_id <> theirs.vec_id
    WHERE CASE
        WHEN len(ours.vector) = len(theirs.vector)
        THEN list_cosine_similarity(ours.vector, theirs.vector) >= 0.93
    END
),
reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION
    SELECT other, origin FROM reached JOIN links USING (vec_id)
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(origin) AS component_id,
    component_id = vec_id AS kept
FROM reached
GROUP BY vec_id
