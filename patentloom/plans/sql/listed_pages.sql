SELECT *, 'https://patents.example/patent/' || publication_number || '/en?oq=' || publication_number AS url
FROM (
    SELECT 'NL' AS country, src_order, original_number, publication_number FROM nl_patents
    UNION ALL SELECT 'US', src_order, patent_num, publication_number FROM us_patents
)
