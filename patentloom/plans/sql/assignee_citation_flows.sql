WITH owners AS (
    SELECT document, assignee
    FROM links
    WHERE assignee <> ''
    GROUP BY document, assignee
    QUALIFY row_number() OVER (PARTITION BY document ORDER BY count(*) DESC, assignee) = 1
)
SELECT a.assignee AS citing_owner, b.assignee AS cited_owner, count(*) AS n_edges,
       count(*) / sum(count(*)) OVER (PARTITION BY a.assignee) AS share
FROM edges
JOIN owners AS a ON a.document = citing
JOIN owners AS b ON b.document = cited
GROUP BY a.assignee, b.assignee
