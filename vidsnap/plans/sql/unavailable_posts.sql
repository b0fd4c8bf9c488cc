-- Distinct (day, post id) of captures classed unavailable.
SELECT DISTINCT day_date AS day, regexp_extract(file_path, '([^/]*?)(\.[^./]*)?$', 1) AS post_id
FROM ({{_payload_kind}}) k WHERE day_date IS NOT NULL AND kind = 'unavailable'
