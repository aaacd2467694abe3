SELECT publication_number FROM real_records
UNION
SELECT publication_number FROM tombstones
