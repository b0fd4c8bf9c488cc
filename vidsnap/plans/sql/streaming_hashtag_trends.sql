-- Capture rows per UTC hour and merged hashtag.
WITH t AS (
  SELECT c.capture_id, date_trunc('hour', c.modified_at) AS window_start, unnest(list_distinct(list_filter(
    list_concat(regexp_extract_all(coalesce(d."desc", ''), '#([^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+)', 1),
                regexp_extract_all(coalesce(d."desc", ''), '#([\p{L}\p{N}_]+)', 1)),
    lambda x: length(x) - length(replace(x, '#', '')) < 2))) AS tag
  FROM captures c JOIN ({{_capture_desc}}) d USING (capture_id)
)
SELECT window_start, tag, count(*)::BIGINT AS captures FROM t GROUP BY ALL
