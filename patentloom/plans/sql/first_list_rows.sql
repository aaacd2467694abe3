SELECT src_order, patent_num, year, firm
FROM us_patents
