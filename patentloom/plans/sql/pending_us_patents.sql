SELECT publication_number, row_idx,
       'https://patents.example/patent/' || publication_number || '/en?oq=' || publication_number AS url,
       count(capture_id) AS n_captures,
       last(capture_id ORDER BY run_no, attempt, capture_id) AS last_capture_id
FROM (SELECT publication_number, row_number() OVER (ORDER BY src_order) - 1 AS row_idx FROM us_patents)
ANTI JOIN patent_datas USING (publication_number)
LEFT JOIN (SELECT * EXCLUDE (url) FROM captures) USING (publication_number)
GROUP BY publication_number, row_idx
