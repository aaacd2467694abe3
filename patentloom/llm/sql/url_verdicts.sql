WITH rules (host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), addresses AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), readings AS (
    SELECT *, true AS as_written, host AS read_host, path AS read_path FROM addresses
    UNION ALL
    SELECT *, false, regexp_extract(host, '([^@]*?)\.?(:[0-9]*)?$', 1), coalesce(nullif(path, ''), '/') FROM addresses
)
SELECT page_id, a.host, a.path, CASE WHEN as_written THEN r.host || r.path END AS rule,
    coalesce(r.verdict, 'allow') AS verdict
FROM readings a LEFT JOIN rules r ON ends_with('.' || read_host, '.' || r.host) AND starts_with(read_path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY r.host IS NULL, as_written DESC, length(r.host || r.path) DESC) = 1
