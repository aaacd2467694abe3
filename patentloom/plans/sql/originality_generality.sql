WITH industries AS (
    SELECT publication_number AS document, arg_min(sic, src_order) AS sic
    FROM prepared_rows WHERE sic IS NOT NULL GROUP BY publication_number
), neighbours AS (
    SELECT patent, side, sic, count(*) AS n
    FROM (SELECT citing AS patent, 'cites' AS side, cited AS document FROM edges UNION ALL SELECT cited, 'cited', citing FROM edges)
    JOIN industries USING (document)
    GROUP BY ALL
)
SELECT publication_number,
       CAST(coalesce(sum(n) FILTER (side = 'cites'), 0) AS BIGINT) AS n_references,
       CAST(coalesce(sum(n) FILTER (side = 'cited'), 0) AS BIGINT) AS n_citers,
       1 - sum(n * n) FILTER (side = 'cites') / (n_references * n_references) AS originality,
       1 - sum(n * n) FILTER (side = 'cited') / (n_citers * n_citers) AS generality
FROM current_records LEFT JOIN neighbours ON patent = publication_number
GROUP BY publication_number
