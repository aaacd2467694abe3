SELECT shard, action,
       count(*) FILTER (action = 'exported' AND table_name = 'patent_datas') AS n_patent_datas,
       count(*) FILTER (action = 'exported' AND table_name = 'patent_citations') AS n_patent_citations,
       count(*) FILTER (action = 'exported' AND table_name = 'non_patent_citations') AS n_non_patent_citations,
       count(*) FILTER (action = 'exported' AND table_name = 'data_cited_by') AS n_data_cited_by
FROM (
    SELECT shard,
           CASE WHEN shard NOT IN (SELECT shard FROM stored_rows) THEN 'no_database'
                WHEN shard IN (SELECT shard FROM export_files WHERE table_name IS NULL)
                 AND shard IN (SELECT shard FROM export_files WHERE table_name IS NOT NULL) THEN 'skipped'
                ELSE 'exported' END AS action
    FROM (SELECT shard FROM stored_rows UNION SELECT shard FROM export_files)
    WHERE shard <> 'main'
)
LEFT JOIN stored_rows USING (shard)
GROUP BY shard, action
