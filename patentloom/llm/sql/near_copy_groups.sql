WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(words[2:]) AS following, len(words) AS n_words FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, following) AS shingle FROM words WHERE following IS NOT NULL OR n_words = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), intersections AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n_common
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id
    GROUP BY a, b
), links AS MATERIALIZED (
    SELECT a, b FROM intersections JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n_common >= 80 * (x.n_shingles + y.n_shingles - n_common)
), reachable (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reachable JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
