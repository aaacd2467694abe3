SELECT publication_number, direction, declared,
       count(DISTINCT fields[2]) FILTER (fields[2] NOT IN ('', '0')) AS listed,
       declared - listed AS gap
FROM (
    SELECT publication_number, 'backward' AS direction, 'patent_citations' AS table_name,
           CAST(n_patent_citations AS BIGINT) AS declared
    FROM current_records
    UNION ALL
    SELECT publication_number, 'forward', 'data_cited_by', n_cited_by FROM current_records
)
LEFT JOIN stored_rows USING (publication_number, table_name)
GROUP BY publication_number, direction, declared
HAVING gap IS DISTINCT FROM 0
