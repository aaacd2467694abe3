SELECT *, sum(n_citations) OVER (PARTITION BY decade ORDER BY lag_years)
          / sum(n_citations) OVER (PARTITION BY decade) AS cumulative_share
FROM (
    SELECT list_year // 10 * 10 AS decade, CAST(year(published) - list_year AS INTEGER) AS lag_years,
           count(*) AS n_citations, count(*) FILTER (cited_by = 'examiner') AS n_examiner
    FROM (
        FROM forward_links
        WHERE published IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY citing, cited ORDER BY shard, id) = 1
    )
    JOIN us_patents USING (publication_number)
    WHERE list_year IS NOT NULL
    GROUP BY ALL
)
