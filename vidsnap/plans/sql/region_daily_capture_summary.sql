-- Snapshot counts per capture day and region over every capture day.
SELECT try_strptime(day, '%Y-%m-%d')::DATE AS job_day, region, count(*)::BIGINT AS rows,
  count(DISTINCT share_url)::BIGINT AS posts,
  count(*) FILTER (WHERE coalesce(createTime_web, "desc", CAST(is_ads AS VARCHAR), video_cover, video_originCover, author_id,
      author_verified, author_uniqueId, author_nickname, author_followerCount, author_followingCount, author_heart,
      author_heartCount, author_videoCount, author_diggCount, author_friendCount, music_id, music_title, music_playUrl,
      music_authorName, stats_diggCount, stats_shareCount, stats_commentCount, stats_playCount, stats_collectCount,
      stats_repostCount) IS NULL)::BIGINT AS empty_payload,
  count(*) FILTER (WHERE aweme_id IS NULL)::BIGINT AS unmatched
FROM (SELECT DISTINCT * FROM ({{_snapshot_rows_by_day}}) r0) r GROUP BY ALL
