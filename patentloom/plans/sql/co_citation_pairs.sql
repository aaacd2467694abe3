WITH counted AS (SELECT *, count(*) OVER (PARTITION BY cited) AS n FROM edges)
SELECT a.cited AS document_a, b.cited AS document_b, count(*) AS n_shared, a.n AS n_a, b.n AS n_b,
       count(*) / sqrt(a.n * b.n) AS strength
FROM counted AS a JOIN counted AS b ON a.citing = b.citing AND a.cited < b.cited
GROUP BY a.cited, b.cited, a.n, b.n
HAVING count(*) >= 3
