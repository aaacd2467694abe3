SELECT document, n_references, n_citers, coalesce(n_both, 0) AS n_consolidating,
       (n_citers - 2 * n_consolidating) / n_citers AS disruption
FROM (SELECT citing AS document, count(*) AS n_references FROM edges GROUP BY citing)
JOIN (SELECT cited AS document, count(*) AS n_citers FROM edges GROUP BY cited) USING (document)
LEFT JOIN (
    SELECT citer.cited AS document, count(DISTINCT citer.citing) AS n_both
    FROM edges AS citer
    JOIN edges AS earlier ON earlier.citing = citer.cited
    JOIN edges AS shortcut ON shortcut.citing = citer.citing AND shortcut.cited = earlier.cited
    GROUP BY citer.cited
) USING (document)
