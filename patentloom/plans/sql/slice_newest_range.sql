SELECT row_idx, src_order, publication_number,
       EXISTS (FROM patent_datas AS p WHERE p.publication_number = n.publication_number) AS is_stored
FROM us_newest_first AS n
WHERE row_idx >= 130 AND row_idx < 140
