SELECT DISTINCT publication_number
FROM tombstones
