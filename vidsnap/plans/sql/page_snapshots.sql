-- Snapshot rows of 2024-09-18 from the day's accepted fetched pages.
WITH captures AS (
  SELECT page_id AS capture_id, 'raw/2024-09-16/2024-09-18/raw_data/' || page_id || '.json' AS file_path,
         CAST(NULL AS TIMESTAMPTZ) AS modified_at, scrape_date, share_url, data
  FROM ({{page_capture_extract}}) p WHERE status = 'ok' AND scrape_date = '2024-09-18'
)
SELECT DISTINCT period_web, share_url, aweme_id, job_date, period, region, first_seen_date, create_time, rescrape_3d, rescrape_7d, createTime_web, "desc", is_ads, video_cover, video_originCover, author_id, author_verified, author_uniqueId, author_nickname, author_followerCount, author_followingCount, author_heart, author_heartCount, author_videoCount, author_diggCount, author_friendCount, music_id, music_title, music_playUrl, music_authorName, stats_diggCount, stats_shareCount, stats_commentCount, stats_playCount, stats_collectCount, stats_repostCount
FROM ({{_snapshot_rows_by_day}}) r WHERE day = '2024-09-18'
