-- Captures with their payload kind, whether they are rejected and whether they hold a post.
SELECT capture_id, file_path, modified_at, day_date, kind, coalesce(len(json_keys(item)) > 0, false) AS has_post,
  coalesce(json_type(j) <> 'OBJECT' OR len(json_keys(j)) = 0 OR json_type(item) = 'NULL' OR (item IS NOT NULL AND json_type(item) <> 'OBJECT')
    OR (json_type(item) = 'OBJECT' AND (
         coalesce(json_type(item, '$.video') NOT IN ('OBJECT', 'NULL'), false)
      OR coalesce(json_type(item, '$.author') NOT IN ('OBJECT', 'NULL'), false)
      OR coalesce(json_type(item, '$.authorStatsV2') NOT IN ('OBJECT', 'NULL'), false)
      OR coalesce(json_type(item, '$.music') NOT IN ('OBJECT', 'NULL'), false)
      OR coalesce(json_type(item, '$.statsV2') NOT IN ('OBJECT', 'NULL'), false))), j IS NULL) AS rejected
FROM (
  SELECT *, CASE WHEN json_type(j, '$."__DEFAULT_SCOPE__"."webapp.video-detail".itemInfo.itemStruct') = 'OBJECT'
                  AND len(json_keys(j, '$."__DEFAULT_SCOPE__"."webapp.video-detail".itemInfo.itemStruct')) > 0
                 THEN json_extract(j, '$."__DEFAULT_SCOPE__"."webapp.video-detail".itemInfo.itemStruct')
                 ELSE json_extract(j, '$.itemInfo.itemStruct') END AS item
  FROM (SELECT *, CASE WHEN json_valid(data) AND data <> '' THEN data END AS j FROM ({{_payload_kind}}))
)
