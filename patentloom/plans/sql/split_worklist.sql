SELECT place // 5000 + 1 AS file_no, place % 5000 + 1 AS record_no, publication_number, patent_num, sic
FROM (SELECT *, row_number() OVER (ORDER BY src_order) - 1 AS place FROM prepared_rows)
