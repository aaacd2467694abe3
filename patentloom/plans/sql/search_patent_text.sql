WITH words AS (
    SELECT publication_number,
           lower(unnest(regexp_extract_all(concat_ws(' ', patent_title, abstract, description, claims), '[A-Za-z]+'))) AS word
    FROM current_records
),
lengths AS (
    SELECT publication_number, patent_title, count(word) AS n_words,
           count(*) OVER () AS n_patents, avg(count(word)) OVER () AS mean_words
    FROM current_records LEFT JOIN words USING (publication_number)
    GROUP BY publication_number, patent_title
),
hits AS (
    SELECT publication_number, CAST(count(*) AS DOUBLE) AS f, count(*) OVER (PARTITION BY word) AS n
    FROM words
    WHERE word IN ('battery', 'separator', 'housing')
    GROUP BY publication_number, word
)
SELECT CAST(row_number() OVER (ORDER BY round(score, 9) DESC, publication_number) AS INTEGER) AS rank, *
FROM (
    SELECT publication_number, patent_title,
           sum(ln(1 + (n_patents - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * n_words / mean_words))) AS score
    FROM hits JOIN lengths USING (publication_number)
    GROUP BY publication_number, patent_title
)
QUALIFY rank <= 100
