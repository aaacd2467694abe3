SELECT publication_number, min(fetched_at) AS first_at, max(fetched_at) AS last_at,
       count(*) AS n_captures, count(error) AS n_errors, max(attempt) AS max_attempt
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY publication_number ORDER BY fetched_at) AS burst
    FROM (
        SELECT publication_number, fetched_at, error, attempt,
               fetched_at > lag(fetched_at) OVER (PARTITION BY publication_number ORDER BY fetched_at)
                            + INTERVAL 10 MINUTE AS opens
        FROM captures
        WHERE publication_number IS NOT NULL
    )
)
GROUP BY publication_number, burst
