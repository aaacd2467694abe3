SELECT publication_number, src_order, patent_num,
       'https://patents.example/patent/' || publication_number || '/en?oq=' || publication_number AS url
FROM prepared_rows ANTI JOIN real_records USING (publication_number)
WHERE publication_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY publication_number ORDER BY src_order) = 1
