SELECT publication_number, patent_num AS original_number, src_order AS row_idx,
       publication_number IN (SELECT publication_number FROM tombstones) AS has_tombstone
FROM prepared_rows ANTI JOIN real_records USING (publication_number)
WHERE publication_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY publication_number ORDER BY src_order) = 1
