SELECT c.*, d.day_date, CASE
    WHEN j IS NULL THEN 'unreadable'
    WHEN json_type(j, '$."__DEFAULT_SCOPE__"."webapp.video-detail".itemInfo.itemStruct') = 'OBJECT'
         AND json_exists(j, '$."__DEFAULT_SCOPE__"."webapp.video-detail".itemInfo.itemStruct.serverABVersions') THEN 'login_gated'
    WHEN json_type(j, '$."__DEFAULT_SCOPE__"."webapp.video-detail"') = 'OBJECT'
         AND list_sort(json_keys(j, '$."__DEFAULT_SCOPE__"."webapp.video-detail"')) = ['statusCode', 'statusMsg']
         AND NOT coalesce(json_type(j, '$."__DEFAULT_SCOPE__"."webapp.video-detail".statusCode') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                          AND json_extract(j, '$."__DEFAULT_SCOPE__"."webapp.video-detail".statusCode')::DOUBLE = 0, false)
      THEN 'unavailable'
    ELSE 'other' END AS kind
FROM captures c
CROSS JOIN LATERAL (SELECT CASE WHEN json_valid(c.data) AND c.data <> '' THEN c.data::JSON END AS j,
  CASE WHEN regexp_full_match(regexp_extract(c.file_path, '^raw/[^/]*/([^/]*)/raw_data/[^/]*$', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_strptime(regexp_extract(c.file_path, '^raw/[^/]*/([^/]*)/raw_data/[^/]*$', 1), '%Y-%m-%d')::DATE END AS day_date) d
