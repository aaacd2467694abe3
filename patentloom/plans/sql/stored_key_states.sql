SELECT publication_number,
       count(*) FILTER (status IS DISTINCT FROM '404') AS n_records,
       count(*) FILTER (status = '404') AS n_tombstones,
       count(DISTINCT shard) AS n_shards,
       CASE WHEN n_tombstones = 0 THEN 'settled' WHEN n_records = 0 THEN 'retry' ELSE 'recovered' END AS state
FROM patent_datas
WHERE publication_number IS NOT NULL
GROUP BY publication_number
