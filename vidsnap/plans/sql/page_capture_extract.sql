-- Fetched pages screened: status, embedded JSON and login flag.
WITH p AS (
  SELECT page_id, share_url, strftime(fetched_at, '%Y-%m-%d') AS scrape_date, html,
    list_filter(regexp_extract_all(html, '(?s)<!--.*?(?:-->|\z)|(<(?i:script)\b[^>]*?\s(?i:id)\s*=\s*(?:(?:"__UNIVERSAL_DATA_FOR_REHYDRATION__"|''__UNIVERSAL_DATA_FOR_REHYDRATION__'')[^>]*|__UNIVERSAL_DATA_FOR_REHYDRATION__(?:[\s/][^>]*)?)>.*?</(?i:script)\s*>)|<(?i:script)\b[^>]*>.*?</(?i:script)\s*>', 1), lambda x: x <> '')[1] AS script
  FROM page_captures
), s AS (
  SELECT *, script IS NOT NULL AS has_script,
    regexp_replace(regexp_extract(script, '(?s)<(?i:script)\b[^>]*?\s(?i:id)\s*=\s*(?:(?:"__UNIVERSAL_DATA_FOR_REHYDRATION__"|''__UNIVERSAL_DATA_FOR_REHYDRATION__'')[^>]*|__UNIVERSAL_DATA_FOR_REHYDRATION__(?:[\s/][^>]*)?)>(.*?)</(?i:script)\s*>', 1),
      '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS body
  FROM p
), st AS (
  SELECT *, CASE
    WHEN length(html) = 0 THEN 'empty'
    WHEN contains(html, 'Security Check') THEN 'blocked'
    WHEN NOT has_script THEN 'no_script'
    WHEN NOT (json_valid(body) AND body <> '' AND json_type(CASE WHEN json_valid(body) AND body <> '' THEN body END) = 'OBJECT'
              AND len(json_keys(CASE WHEN json_valid(body) AND body <> '' THEN body END)) > 0) THEN 'bad_json'
    ELSE 'ok' END AS status
  FROM s
)
SELECT page_id, share_url, scrape_date, status,
  coalesce(status = 'ok'
    AND json_type(CASE WHEN status = 'ok' THEN body END, '$."__DEFAULT_SCOPE__"."webapp.video-detail".itemInfo.itemStruct') = 'OBJECT'
    AND json_exists(CASE WHEN status = 'ok' THEN body END, '$."__DEFAULT_SCOPE__"."webapp.video-detail".itemInfo.itemStruct.serverABVersions'), false) AS login_gated,
  CASE WHEN status = 'ok' THEN body END AS data
FROM st
