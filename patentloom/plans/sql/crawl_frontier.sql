SELECT document AS publication_number, count(DISTINCT links.publication_number) AS n_linked,
       'https://patents.example/patent/' || document || '/en?oq=' || document AS url
FROM links
ANTI JOIN (
    SELECT publication_number AS document FROM patent_datas
    UNION SELECT publication_number FROM worklist_prepared
    UNION SELECT publication_number FROM nl_patents
    UNION SELECT publication_number FROM us_patents
) USING (document)
WHERE left(document, 2) IN ('NL', 'US')
GROUP BY document
