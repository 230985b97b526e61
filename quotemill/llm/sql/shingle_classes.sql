WITH RECURSIVE texts AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER next_4 AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW next_4 AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY count(*) OVER next_4 = 4 OR place = 1
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
),
links AS (
    SELECT ours.doc_id, theirs.doc_id AS other
    FROM sized AS ours
    JOIN sized AS theirs ON ours.shingle = theirs.shingle AND ours.doc_id <> theirs.doc_id
    GROUP BY ours.doc_id, theirs.doc_id, ours.size, theirs.size
    HAVING 100 * count(*) >= 85 * (ours.size + theirs.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id)
)
SELECT
    doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
    min(origin) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached
GROUP BY doc_id
