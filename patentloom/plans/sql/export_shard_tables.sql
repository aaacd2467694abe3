SELECT shard, table_name, count(id) AS n_records, min(id) AS min_id, max(id) AS max_id,
       CAST(coalesce(sum(len([f FOR f IN fields IF coalesce(f, '') = ''])), 0) AS BIGINT) AS n_empty,
       CAST(coalesce(sum(length(array_to_string(fields, ''))), 0) AS BIGINT) AS n_chars
FROM shard_tables LEFT JOIN stored_rows USING (shard, table_name)
GROUP BY shard, table_name
