SELECT office, rank, document, n_citers, id IS NOT NULL AS is_stored, patent_title
FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY office ORDER BY n_citers DESC, document) AS INTEGER) AS rank
    FROM (SELECT left(cited, 2) AS office, cited AS document, count(*) AS n_citers FROM edges GROUP BY cited)
)
LEFT JOIN current_records ON publication_number = document
WHERE rank <= 100
