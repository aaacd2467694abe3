SELECT *,
       n_citers / nullif(avg(n_citers) OVER (PARTITION BY year), 0) AS relative_impact,
       (rank() OVER (PARTITION BY year ORDER BY n_citers) - 1) / count(*) OVER (PARTITION BY year) AS share_below
FROM (
    SELECT publication_number, list_year AS year,
           count(DISTINCT citing) FILTER (year(published) BETWEEN list_year AND list_year + 5) AS n_citers
    FROM us_patents
    SEMI JOIN real_records USING (publication_number)
    LEFT JOIN forward_links USING (publication_number)
    WHERE list_year IS NOT NULL
    GROUP BY publication_number, list_year
)
