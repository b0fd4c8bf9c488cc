SELECT *,
  CASE WHEN regexp_full_match(stats_playCount, '[0-9]+') THEN TRY_CAST(stats_playCount AS BIGINT) END AS plays_n,
  CASE WHEN regexp_full_match(stats_diggCount, '[0-9]+') THEN TRY_CAST(stats_diggCount AS BIGINT) END AS likes_n,
  CASE WHEN regexp_full_match(author_followerCount, '[0-9]+') THEN TRY_CAST(author_followerCount AS BIGINT) END AS followers_n
FROM loaded_posts
