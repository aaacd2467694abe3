SELECT shard, table_name, count(id) AS n_rows
FROM shard_tables LEFT JOIN stored_rows USING (shard, table_name)
GROUP BY shard, table_name
