SELECT CAST(2 - grouping(office) - grouping(standing) AS INTEGER) AS level,
       coalesce(office, 'ALL') AS country, coalesce(standing, 'ALL') AS status,
       count(*) AS n_patents, avg(n_claims) AS mean_claims, median(CAST(n_claims AS DOUBLE)) AS median_claims,
       count(*) FILTER (has_literature) AS n_with_literature
FROM (
    SELECT left(publication_number, 2) AS office, coalesce(nullif(status, ''), 'unknown') AS standing, n_claims,
           publication_number IN (
               SELECT publication_number FROM non_patent_citations WHERE title NOT IN ('', '0')
           ) AS has_literature
    FROM current_records
)
GROUP BY ROLLUP (office, standing)
HAVING count(*) > 0
