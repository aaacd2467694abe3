WITH counted AS (SELECT *, count(*) OVER (PARTITION BY citing) AS n FROM edges QUALIFY n >= 3)
SELECT a.citing AS document_a, b.citing AS document_b, count(*) AS n_shared,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM counted AS a JOIN counted AS b ON a.cited = b.cited AND a.citing < b.citing
GROUP BY a.citing, b.citing, a.n, b.n
HAVING n_shared >= 3 AND jaccard >= 0.5
