SELECT shard, id, nullif(COLUMNS(* EXCLUDE (id, shard)), '')
FROM patent_datas
