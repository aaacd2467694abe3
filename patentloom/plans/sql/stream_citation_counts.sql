SELECT publication_number,
       count(DISTINCT document) AS n_citers,
       count(DISTINCT document) FILTER (cited_by = 'examiner') AS n_examiner_citers,
       max(published) AS latest_date
FROM forward_links
GROUP BY publication_number
