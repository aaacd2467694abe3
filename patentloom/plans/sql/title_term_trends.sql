WITH titles AS (
    SELECT *, count(*) OVER (PARTITION BY period) AS n_period, count(*) OVER () AS n_all
    FROM (
        SELECT document, title, CAST(year(published) // 5 * 5 AS INTEGER) AS period
        FROM forward_links
        WHERE published IS NOT NULL AND title IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY document ORDER BY shard, id) = 1
    )
),
terms AS (
    SELECT period, term, n_period, n_all, count(*) AS n_documents, sum(count(*)) OVER (PARTITION BY term) AS n_term
    FROM (SELECT DISTINCT *, lower(unnest(regexp_extract_all(title, '[A-Za-z]{4,}'))) AS term FROM titles)
    GROUP BY period, term, n_period, n_all
)
SELECT period,
       CAST(row_number() OVER (PARTITION BY period ORDER BY n_documents * n_all - n_term * n_period DESC, term) AS INTEGER) AS rank,
       term, n_documents, n_documents / n_period - n_term / n_all AS excess
FROM terms
QUALIFY rank <= 20
