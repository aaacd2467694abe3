SELECT src_order, publication_number
FROM nl_patents ANTI JOIN patent_datas USING (publication_number)
