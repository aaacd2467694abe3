SELECT publication_number, table_name,
       CASE WHEN n_records > 0 AND n_rows = 0 THEN 'no_rows'
            WHEN n_records = 0 AND n_rows > 0 THEN 'orphan'
            WHEN n_rows % nullif(n_records, 0) <> 0 THEN 'uneven' END AS finding,
       n_records, n_rows
FROM (
    SELECT *,
           (SELECT count(*) FROM real_records AS r WHERE r.publication_number = k.publication_number) AS n_records,
           (SELECT count(*) FROM stored_rows AS s
            WHERE s.publication_number = k.publication_number AND s.table_name = k.table_name) AS n_rows
    FROM (
        SELECT publication_number, unnest(['patent_citations', 'non_patent_citations', 'data_cited_by']) AS table_name
        FROM (SELECT DISTINCT publication_number FROM stored_rows)
    ) AS k
)
WHERE finding IS NOT NULL
