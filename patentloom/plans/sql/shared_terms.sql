-- Terms that the statements in this folder build on.
WITH
missing_cells AS (
    SELECT unnest(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                   '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null']) AS cell
),
numbers AS (
    SELECT cell, value, CAST(trunc(value) AS BIGINT) AS whole
    FROM (
        SELECT cell, TRY_CAST(regexp_replace(cell, '[\s\v]', '', 'g') AS DOUBLE) AS value
        FROM (
            SELECT appln_nr_original AS cell FROM worklist_nl
            UNION SELECT patent_num FROM worklist_us
            UNION SELECT year FROM worklist_us
        )
        WHERE regexp_full_match(cell, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
    )
    WHERE abs(value) < 1e15
),
nl_patents AS (
    SELECT min(src_order) AS src_order, CAST(whole AS VARCHAR) AS original_number, 'NL' || whole AS publication_number
    FROM worklist_nl JOIN numbers ON cell = appln_nr_original
    GROUP BY cell, whole
),
us_patents AS (
    SELECT src_order, patent_num, year, firm, 'US' || patent_num AS publication_number,
           value AS year_value, CAST(CASE WHEN whole BETWEEN 1 AND 9999 THEN whole END AS INTEGER) AS list_year
    FROM worklist_us LEFT JOIN numbers ON cell = year
    WHERE patent_num NOT IN (FROM missing_cells)
    QUALIFY row_number() OVER (PARTITION BY patent_num ORDER BY src_order) = 1
),
us_newest_first AS (
    SELECT row_number() OVER (ORDER BY year_value DESC NULLS LAST, src_order) - 1 AS row_idx,
           src_order, 'US' || whole AS publication_number, year_value
    FROM us_patents JOIN numbers ON cell = patent_num
),
prepared_rows AS (
    SELECT src_order,
           CASE WHEN publication_number NOT IN (FROM missing_cells) THEN publication_number END AS publication_number,
           CASE WHEN patent_num NOT IN (FROM missing_cells) THEN patent_num END AS patent_num,
           CASE WHEN sic NOT IN (FROM missing_cells) THEN sic END AS sic
    FROM worklist_prepared
),
real_records AS (
    FROM patent_datas WHERE publication_number IS NOT NULL AND status IS DISTINCT FROM '404'
),
tombstones AS (
    FROM patent_datas WHERE publication_number IS NOT NULL AND status = '404'
),
current_rows AS (
    SELECT *, status IS NOT DISTINCT FROM '404' AS is_tombstone,
           TRY_CAST(regexp_extract(total_number_of_claims, '^\d{1,9}$') AS INTEGER) AS n_claims,
           TRY_CAST(regexp_extract(total_cited_by, '^\d{1,9}$') AS INTEGER) AS n_cited_by,
           TRY_CAST(regexp_extract(total_patent_citations, '^\d{1,9}$') AS INTEGER) AS n_patent_citations
    FROM patent_datas
    WHERE publication_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY publication_number ORDER BY status IS NOT DISTINCT FROM '404', shard, id) = 1
),
current_records AS (
    FROM current_rows WHERE NOT is_tombstone
),
stored_rows AS (
    SELECT 'patent_datas' AS table_name, shard, id, publication_number,
           [publication_number, original_number, patent_title, abstract, description, claims,
            total_number_of_claims, total_cited_by, total_patent_citations, status] AS fields
    FROM patent_datas
    UNION ALL
    SELECT 'patent_citations', shard, id, publication_number,
           [publication_number, patent_citation, publication_date, assignee, title, cited_by]
    FROM patent_citations
    UNION ALL
    SELECT 'non_patent_citations', shard, id, publication_number,
           [publication_number, patent_citation, publication_date, assignee, title]
    FROM non_patent_citations
    UNION ALL
    SELECT 'data_cited_by', shard, id, publication_number,
           [publication_number, patent_citation, publication_date, assignee, title, cited_by]
    FROM data_cited_by
),
shard_tables AS (
    SELECT shard, unnest(['patent_datas', 'patent_citations', 'non_patent_citations', 'data_cited_by']) AS table_name
    FROM (SELECT DISTINCT shard FROM stored_rows)
),
links AS (
    SELECT *,
           CASE side WHEN 'backward' THEN publication_number ELSE document END AS citing,
           CASE side WHEN 'backward' THEN document ELSE publication_number END AS cited,
           CASE WHEN regexp_full_match(publication_date, '\d{4}-\d\d-\d\d') AND publication_date >= '0001'
                THEN TRY_CAST(publication_date AS DATE) END AS published
    FROM (
        SELECT *, regexp_replace(regexp_replace(patent_citation, '[*†‡]', '', 'g'), '(\d)[A-Z]\d?$', '\1') AS document
        FROM (SELECT 'backward' AS side, * FROM patent_citations UNION ALL SELECT 'forward', * FROM data_cited_by)
        WHERE patent_citation <> '0'
    )
    WHERE publication_number <> '' AND document <> '' AND document <> publication_number
),
forward_links AS (
    FROM links WHERE side = 'forward'
),
edges AS (
    SELECT DISTINCT citing, cited FROM links
)
