-- Newest capture per file path (modified_at, then capture_id).
SELECT file_path, regexp_extract(file_path, '^raw/[^/]*/([^/]*)/raw_data/[^/]*$', 1) AS day,
       regexp_extract(file_path, '([^/]*?)(\.[^./]*)?$', 1) AS post_id,
       capture_id, modified_at, scrape_date, share_url, data
FROM (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY modified_at DESC, capture_id DESC) AS rn FROM captures)
WHERE rn = 1
