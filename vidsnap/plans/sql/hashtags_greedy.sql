-- Caption hashtags ending only at whitespace.
SELECT capture_id, regexp_extract_all(coalesce("desc", ''), '#([^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+)', 1) AS tags FROM ({{_capture_desc}}) d
