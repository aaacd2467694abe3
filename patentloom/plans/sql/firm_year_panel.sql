SELECT *, CAST(sum(n_patents) OVER (PARTITION BY firm ORDER BY year) AS BIGINT) AS patents_to_date
FROM (
    SELECT holdings.firm, list_year AS year, count(*) AS n_patents, count(id) AS n_stored,
           CAST(coalesce(sum(n_claims), 0) AS BIGINT) AS n_claims,
           CAST(coalesce(sum(n_citers), 0) AS BIGINT) AS n_citations
    FROM (
        SELECT DISTINCT firm, patent_num FROM worklist_us WHERE firm NOT IN (FROM missing_cells)
    ) AS holdings
    JOIN us_patents USING (patent_num)
    LEFT JOIN current_records USING (publication_number)
    LEFT JOIN (
        SELECT publication_number, count(DISTINCT citing) AS n_citers FROM forward_links GROUP BY publication_number
    ) USING (publication_number)
    WHERE list_year IS NOT NULL
    GROUP BY holdings.firm, list_year
)
