-- Captures whose page-shape post object has the login key.
SELECT capture_id, file_path, share_url, regexp_extract(file_path, '([^/]*?)(\.[^./]*)?$', 1) AS post_id
FROM ({{_payload_kind}}) k
WHERE json_type(CASE WHEN json_valid(data) AND data <> '' THEN data END, '$."__DEFAULT_SCOPE__"."webapp.video-detail".itemInfo.itemStruct') = 'OBJECT'
  AND json_exists(CASE WHEN json_valid(data) AND data <> '' THEN data END, '$."__DEFAULT_SCOPE__"."webapp.video-detail".itemInfo.itemStruct.serverABVersions')
