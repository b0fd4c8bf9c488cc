-- Counters of each post and job date as numbers.
SELECT aweme_id, job_date, max(author_id) AS author_id, max(music_id) AS music_id,
  max(CASE WHEN regexp_full_match(stats_playCount, '[0-9]+') THEN TRY_CAST(stats_playCount AS BIGINT) END) AS plays,
  max(CASE WHEN regexp_full_match(stats_diggCount, '[0-9]+') THEN TRY_CAST(stats_diggCount AS BIGINT) END) AS likes,
  max(CASE WHEN regexp_full_match(stats_commentCount, '[0-9]+') THEN TRY_CAST(stats_commentCount AS BIGINT) END) AS comments,
  max(CASE WHEN regexp_full_match(stats_shareCount, '[0-9]+') THEN TRY_CAST(stats_shareCount AS BIGINT) END) AS shares,
  max(CASE WHEN regexp_full_match(stats_collectCount, '[0-9]+') THEN TRY_CAST(stats_collectCount AS BIGINT) END) AS saves,
  max(CASE WHEN regexp_full_match(stats_repostCount, '[0-9]+') THEN TRY_CAST(stats_repostCount AS BIGINT) END) AS reposts,
  max(CASE WHEN regexp_full_match(author_followerCount, '[0-9]+') THEN TRY_CAST(author_followerCount AS BIGINT) END) AS followers
FROM loaded_posts WHERE aweme_id IS NOT NULL AND job_date IS NOT NULL GROUP BY aweme_id, job_date
