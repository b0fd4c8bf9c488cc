SELECT c.capture_id, CASE WHEN j IS NOT NULL AND json_type(j) = 'OBJECT' THEN
    json_extract_string(CASE WHEN json_type(j, '$."__DEFAULT_SCOPE__"."webapp.video-detail".itemInfo.itemStruct') = 'OBJECT'
                              AND len(json_keys(j, '$."__DEFAULT_SCOPE__"."webapp.video-detail".itemInfo.itemStruct')) > 0
                             THEN json_extract(j, '$."__DEFAULT_SCOPE__"."webapp.video-detail".itemInfo.itemStruct')
                             ELSE json_extract(j, '$.itemInfo.itemStruct') END, '$.desc') END AS "desc"
FROM captures c CROSS JOIN LATERAL (SELECT CASE WHEN json_valid(c.data) AND c.data <> '' THEN c.data::JSON END AS j) x
