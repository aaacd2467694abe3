SELECT src_order, row_idx, CAST(row_idx % 4 AS INTEGER) AS worker, publication_number,
       'https://patents.example/patent/' || publication_number || '/en?oq=' || publication_number AS url
FROM (
    SELECT src_order, publication_number, row_number() OVER (ORDER BY src_order) - 1 AS row_idx
    FROM prepared_rows
    ANTI JOIN (FROM real_records ANTI JOIN tombstones USING (publication_number)) USING (publication_number)
)
