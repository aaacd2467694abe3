SELECT row_number() OVER (ORDER BY src_order) - 1 AS row_idx, src_order, original_number, publication_number,
       'https://patents.example/patent/' || publication_number || '/en?oq=' || publication_number AS url
FROM nl_patents
