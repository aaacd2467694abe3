SELECT shard, table_name, count(*) FILTER (table_name = 'patent_datas') AS n_rows
FROM shard_tables JOIN patent_datas USING (shard)
GROUP BY shard, table_name
