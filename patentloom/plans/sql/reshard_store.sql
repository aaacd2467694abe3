WITH homes AS (
    SELECT publication_number, min(row_idx) // 5000 * 5000 AS start FROM us_newest_first GROUP BY publication_number
), moved AS (
    SELECT table_name, publication_number, shard AS old_shard, id AS old_id,
           CASE WHEN start IS NULL OR table_name = 'patent_datas' AND fields[-1] = '404' THEN 'main'
                ELSE concat_ws('_', 'US', start, start + 5000) END AS home
    FROM stored_rows LEFT JOIN homes USING (publication_number)
)
SELECT table_name, home AS shard, row_number() OVER (PARTITION BY table_name, home ORDER BY old_shard, old_id) AS id,
       publication_number, old_shard, old_id
FROM moved
