SELECT row_idx, src_order, publication_number, year_value AS year,
       'US_' || (row_idx // 10000 * 10000) || '_' || (row_idx // 10000 * 10000 + 10000) AS shard
FROM us_newest_first
