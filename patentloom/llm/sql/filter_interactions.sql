-- Applies every order of the five filters to every document.
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || name
    FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS names(name)
    WHERE NOT contains(filter_order, name)
),
texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(documents.text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE labels.toxic = 1) AS toxic,
           concat(
               if(len(words) < 200, 'A', ''),
               if(100 * list_unique(words) < 50 * len(words), 'B', ''),
               if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
               if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
               if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
           ) AS fails
    FROM texts
),
fates AS (
    SELECT part, filter_order, CAST(step AS INTEGER) AS step, filter_order[step] AS name, good, toxic, fails,
           contains(fails, name) AS fails_here,
           translate(fails, left(filter_order, step - 1), '') <> fails AS went_earlier
    FROM judged, orders, range(1, 6) AS steps(step)
    WHERE length(filter_order) = 5
)
SELECT part, filter_order, step,
       count(*) FILTER (NOT fails_here AND NOT went_earlier) AS kept,
       count(*) FILTER (fails_here AND NOT went_earlier) AS removed,
       count(*) FILTER (fails_here AND went_earlier) AS redundant,
       count(*) FILTER (fails = name) AS unique_fails,
       count(*) FILTER (fails_here AND NOT went_earlier AND good) AS good_lost,
       count(*) FILTER (fails_here AND NOT went_earlier AND toxic) AS toxic_lost,
       CAST(sum(removed) OVER (PARTITION BY part, name) AS BIGINT) AS shapley,
       name AS "filter"
FROM fates
GROUP BY part, filter_order, step, name
