-- Snapshot rows of every capture day (not de-duplicated), with the capture's
-- folder day as text in ``day``.  Included by other reference queries.
WITH caps AS (
  SELECT c.*, regexp_extract(file_path, '^raw/[^/]*/([^/]*)/raw_data/[^/]*$', 1) AS day
  FROM captures c
), day_caps AS (
  SELECT * FROM caps WHERE regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(day, '%Y-%m-%d') IS NOT NULL
), parsed AS (
  SELECT *,
    CASE WHEN json_valid(data) THEN json_extract(data, '$."__DEFAULT_SCOPE__"."webapp.video-detail".itemInfo.itemStruct') END AS page_item,
    CASE WHEN json_valid(data) THEN json_extract(data, '$.itemInfo.itemStruct') END AS api_item
  FROM day_caps
), chosen AS (
  SELECT *,
    CASE WHEN json_type(page_item) = 'OBJECT' AND len(json_keys(page_item)) > 0 THEN page_item ELSE api_item END AS item
  FROM parsed
  WHERE json_valid(data) AND json_type(data::JSON) = 'OBJECT' AND len(json_keys(data)) > 0
), accepted AS (
  SELECT * FROM chosen
  WHERE NOT coalesce(
    json_type(item) = 'NULL'
    OR (item IS NOT NULL AND json_type(item) <> 'OBJECT')
    OR (json_type(item) = 'OBJECT' AND (
         json_type(item, '$.video') NOT IN ('OBJECT', 'NULL')
      OR json_type(item, '$.author') NOT IN ('OBJECT', 'NULL')
      OR json_type(item, '$.authorStatsV2') NOT IN ('OBJECT', 'NULL')
      OR json_type(item, '$.music') NOT IN ('OBJECT', 'NULL')
      OR json_type(item, '$.statsV2') NOT IN ('OBJECT', 'NULL'))), false)
), man AS (
  SELECT *, regexp_replace(share_url, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS url_key
  FROM manifest
), man_last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY job_date, url_key ORDER BY pos DESC) AS rn FROM man WHERE url_key <> ''
  ) WHERE rn = 1
), typed AS (
  SELECT url_key, job_date AS job_date_text, aweme_id, period, region,
    CASE WHEN regexp_full_match(job_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(job_date, '%Y-%m-%d')::DATE END AS job_date,
    CASE WHEN regexp_full_match(first_seen_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(first_seen_date, '%Y-%m-%d')::DATE END AS first_seen_date,
    CASE WHEN regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
      THEN try_strptime(substr(create_time, 1, 19), '%Y-%m-%dT%H:%M:%S')
           + to_microseconds(CAST(rpad(coalesce(regexp_extract(create_time, '\.([0-9]+)$', 1), ''), 6, '0') AS BIGINT)) END AS create_time,
    CASE WHEN regexp_full_match(rescrape_3d, '[+-]?[0-9]+') THEN TRY_CAST(rescrape_3d AS TINYINT) END AS rescrape_3d,
    CASE WHEN regexp_full_match(rescrape_7d, '[+-]?[0-9]+') THEN TRY_CAST(rescrape_7d AS TINYINT) END AS rescrape_7d
  FROM man_last
)
SELECT a.day,
  strftime(date_trunc('week', try_strptime(a.day, '%Y-%m-%d')), '%Y-%m-%d') AS period_web, a.share_url, t.aweme_id, t.job_date, t.period, t.region, t.first_seen_date,
  t.create_time, t.rescrape_3d, t.rescrape_7d,
  json_extract_string(item, '$.createTime') AS createTime_web,
  json_extract_string(item, '$.desc') AS "desc",
  CASE WHEN json_type(item, '$.isAd') = 'BOOLEAN' THEN json_extract(item, '$.isAd')::BOOLEAN END AS is_ads,
  json_extract_string(item, '$.video.cover') AS video_cover,
  json_extract_string(item, '$.video.originCover') AS video_originCover,
  json_extract_string(item, '$.author.id') AS author_id,
  json_extract_string(item, '$.author.verified') AS author_verified,
  json_extract_string(item, '$.author.uniqueId') AS author_uniqueId,
  json_extract_string(item, '$.author.nickname') AS author_nickname,
  json_extract_string(item, '$.authorStatsV2.followerCount') AS author_followerCount,
  json_extract_string(item, '$.authorStatsV2.followingCount') AS author_followingCount,
  json_extract_string(item, '$.authorStatsV2.heart') AS author_heart,
  json_extract_string(item, '$.authorStatsV2.heartCount') AS author_heartCount,
  json_extract_string(item, '$.authorStatsV2.videoCount') AS author_videoCount,
  json_extract_string(item, '$.authorStatsV2.diggCount') AS author_diggCount,
  json_extract_string(item, '$.authorStatsV2.friendCount') AS author_friendCount,
  json_extract_string(item, '$.music.id') AS music_id,
  json_extract_string(item, '$.music.title') AS music_title,
  json_extract_string(item, '$.music.playUrl') AS music_playUrl,
  json_extract_string(item, '$.music.authorName') AS music_authorName,
  json_extract_string(item, '$.statsV2.diggCount') AS stats_diggCount,
  json_extract_string(item, '$.statsV2.shareCount') AS stats_shareCount,
  json_extract_string(item, '$.statsV2.commentCount') AS stats_commentCount,
  json_extract_string(item, '$.statsV2.playCount') AS stats_playCount,
  json_extract_string(item, '$.statsV2.collectCount') AS stats_collectCount,
  json_extract_string(item, '$.statsV2.repostCount') AS stats_repostCount
FROM accepted a LEFT JOIN typed t ON a.share_url = t.url_key AND a.day = t.job_date_text
