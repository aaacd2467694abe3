WITH counts AS (
    SELECT year, assignee, count(*) AS n
    FROM (
        SELECT DISTINCT CAST(year(published) AS INTEGER) AS year, assignee, citing, cited
        FROM forward_links
        WHERE published IS NOT NULL AND assignee <> ''
    )
    GROUP BY year, assignee
)
SELECT this.year, CAST(row_number() OVER (PARTITION BY this.year ORDER BY this.n DESC, this.assignee) AS INTEGER) AS rank,
       this.assignee, this.n AS n_citations, coalesce(earlier.n, 0) AS previous_n
FROM counts AS this
LEFT JOIN counts AS earlier ON earlier.assignee = this.assignee AND earlier.year = this.year - 1
QUALIFY rank <= 10
