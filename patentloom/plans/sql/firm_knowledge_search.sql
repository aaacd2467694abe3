WITH holdings AS (
    SELECT DISTINCT worklist_us.firm, publication_number, list_year
    FROM worklist_us JOIN us_patents USING (patent_num)
    WHERE worklist_us.firm NOT IN (FROM missing_cells)
),
citations AS (
    SELECT firm, list_year AS year, citing, cited
    FROM holdings JOIN edges ON citing = publication_number
    WHERE list_year IS NOT NULL
),
judged AS (
    SELECT *,
           EXISTS (FROM holdings WHERE holdings.firm = later.firm AND publication_number = later.cited) AS is_own,
           (
               SELECT count(*) FROM citations AS earlier
               WHERE earlier.firm = later.firm AND earlier.cited = later.cited
                 AND earlier.year BETWEEN later.year - 5 AND later.year - 1
           ) AS n_earlier
    FROM citations AS later
)
SELECT firm, year, count(DISTINCT citing) AS n_patents, count(*) AS n_citations, count(*) FILTER (is_own) AS n_own,
       count(*) FILTER (NOT is_own AND n_earlier > 0) AS n_repeated,
       count(*) FILTER (NOT is_own AND n_earlier = 0) AS n_new,
       n_new / n_citations AS search_scope, avg(n_earlier) AS search_depth
FROM judged
GROUP BY firm, year
