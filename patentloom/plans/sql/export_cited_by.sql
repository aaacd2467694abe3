SELECT id, nullif(COLUMNS(* EXCLUDE (id, shard)), '')
FROM data_cited_by
WHERE shard = 'main'
