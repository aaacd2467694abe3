WITH weights AS (
    SELECT publication_number, word,
           count(*) * ln((SELECT count(*) FROM current_records) / count(*) OVER (PARTITION BY word)) AS weight
    FROM (
        SELECT publication_number,
               lower(unnest(regexp_extract_all(concat_ws(' ', patent_title, abstract, claims), '[A-Za-z]+'))) AS word
        FROM current_records
    )
    GROUP BY publication_number, word
),
norms AS (
    SELECT publication_number, sqrt(sum(weight * weight)) AS norm
    FROM current_records LEFT JOIN weights USING (publication_number)
    GROUP BY publication_number
),
products AS (
    SELECT citing, cited, count(*) AS n, sum(x.weight * y.weight) AS dot
    FROM edges
    JOIN weights AS x ON x.publication_number = citing
    JOIN weights AS y ON y.publication_number = cited AND y.word = x.word
    GROUP BY citing, cited
)
SELECT citing, cited, coalesce(n, 0) AS n_shared_words, coalesce(dot / nullif(a.norm * b.norm, 0), 0) AS similarity
FROM edges
JOIN norms AS a ON a.publication_number = citing
JOIN norms AS b ON b.publication_number = cited
LEFT JOIN products USING (citing, cited)
