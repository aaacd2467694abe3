SELECT CAST(row_number() OVER (ORDER BY n_patents DESC, reference) AS INTEGER) AS rank, *
FROM (
    SELECT translate(
               trim(regexp_replace(regexp_replace(title, '[*†‡]', '', 'g'), '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g'), ' '),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           ) AS reference,
           count(DISTINCT publication_number) AS n_patents, count(DISTINCT title) AS n_spellings
    FROM non_patent_citations
    WHERE publication_number IS NOT NULL AND title <> '0'
    GROUP BY reference
    HAVING reference <> ''
)
QUALIFY rank <= 100
