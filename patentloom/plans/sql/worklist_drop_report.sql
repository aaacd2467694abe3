SELECT country, verdict, count(*) AS n_rows, min(src_order) AS first_src_order
FROM (
    SELECT country, src_order,
           CASE WHEN cell IS NULL OR cell IN (FROM missing_cells) THEN 'missing'
                WHEN src_order > min(src_order) OVER (PARTITION BY country, cell) THEN 'repeat'
                WHEN whole IS NULL THEN 'not_numeric'
                WHEN src_order > min(src_order) OVER (PARTITION BY country, whole) THEN 'alias'
                ELSE 'kept' END AS verdict
    FROM (
        SELECT 'NL' AS country, src_order, appln_nr_original AS cell FROM worklist_nl
        UNION ALL SELECT 'US', src_order, patent_num FROM worklist_us
    )
    LEFT JOIN numbers USING (cell)
)
GROUP BY country, verdict
