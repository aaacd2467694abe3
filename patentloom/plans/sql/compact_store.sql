SELECT 'patent_datas' AS table_name, shard, id, publication_number FROM current_rows
UNION ALL
SELECT table_name, shard, id, publication_number
FROM stored_rows
WHERE table_name <> 'patent_datas' AND publication_number IN (SELECT publication_number FROM real_records)
QUALIFY row_number() OVER (PARTITION BY table_name, fields ORDER BY shard, id) = 1
