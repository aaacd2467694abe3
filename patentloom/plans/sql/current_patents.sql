SELECT publication_number, shard, id, original_number, patent_title, abstract, description, claims,
       n_claims AS total_number_of_claims, n_cited_by AS total_cited_by, n_patent_citations AS total_patent_citations,
       status, is_tombstone
FROM current_rows
