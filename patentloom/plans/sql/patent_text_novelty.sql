WITH dated AS (
    SELECT publication_number, list_year AS year,
           regexp_extract_all(concat_ws(' ', patent_title, abstract, claims), '[A-Za-z]{4,}') AS words
    FROM current_records JOIN us_patents USING (publication_number)
    WHERE list_year IS NOT NULL
), terms AS (
    SELECT DISTINCT publication_number, year, lower(unnest(words)) AS term FROM dated
), pairs AS (
    SELECT a.publication_number, a.year = min(a.year) OVER same_pair AS is_new,
           count(*) OVER same_pair - count(*) OVER (PARTITION BY a.term, b.term, a.year) AS n_other_years
    FROM terms AS a JOIN terms AS b ON a.publication_number = b.publication_number AND a.term < b.term
    WINDOW same_pair AS (PARTITION BY a.term, b.term)
)
SELECT publication_number, year, count(is_new) AS n_pairs, count(*) FILTER (is_new) AS n_new_pairs,
       CAST(coalesce(sum(n_other_years) FILTER (is_new), 0) AS BIGINT) AS n_reuses
FROM dated LEFT JOIN pairs USING (publication_number)
GROUP BY publication_number, year
