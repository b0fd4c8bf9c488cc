-- Captures of 2024-09-18 that cannot become snapshot rows, with the first reason that applies.
WITH c AS (
  SELECT *, CASE WHEN json_valid(data) AND data <> '' THEN data END AS j FROM captures
  WHERE regexp_extract(file_path, '^raw/[^/]*/([^/]*)/raw_data/[^/]*$', 1) = '2024-09-18'
), i AS (
  SELECT *, CASE WHEN json_type(j, '$."__DEFAULT_SCOPE__"."webapp.video-detail".itemInfo.itemStruct') = 'OBJECT'
                  AND len(json_keys(j, '$."__DEFAULT_SCOPE__"."webapp.video-detail".itemInfo.itemStruct')) > 0
                 THEN json_extract(j, '$."__DEFAULT_SCOPE__"."webapp.video-detail".itemInfo.itemStruct')
                 ELSE json_extract(j, '$.itemInfo.itemStruct') END AS item
  FROM c
), r AS (
  SELECT capture_id, file_path, share_url, CASE
    WHEN j IS NULL THEN 'not_json'
    WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
    WHEN len(json_keys(j)) = 0 THEN 'empty'
    WHEN json_type(item) = 'NULL' OR (item IS NOT NULL AND json_type(item) <> 'OBJECT')
      OR (json_type(item) = 'OBJECT' AND (
           coalesce(json_type(item, '$.video') NOT IN ('OBJECT', 'NULL'), false)
        OR coalesce(json_type(item, '$.author') NOT IN ('OBJECT', 'NULL'), false)
        OR coalesce(json_type(item, '$.authorStatsV2') NOT IN ('OBJECT', 'NULL'), false)
        OR coalesce(json_type(item, '$.music') NOT IN ('OBJECT', 'NULL'), false)
        OR coalesce(json_type(item, '$.statsV2') NOT IN ('OBJECT', 'NULL'), false))) THEN 'bad_shape'
  END AS reason FROM i
)
SELECT * FROM r WHERE reason IS NOT NULL
