SELECT publication_number FROM real_records
EXCEPT
SELECT publication_number FROM tombstones
