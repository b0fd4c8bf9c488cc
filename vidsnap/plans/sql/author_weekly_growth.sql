-- Greatest counted follower count per author and week, with the previous counted week.
WITH w AS (
  SELECT author_id, period_web,
         max(CASE WHEN regexp_full_match(author_followerCount, '[0-9]+') THEN TRY_CAST(author_followerCount AS BIGINT) END) AS followers
  FROM loaded_posts WHERE author_id IS NOT NULL GROUP BY ALL
), c AS (SELECT * FROM w WHERE followers IS NOT NULL)
SELECT author_id, period_web, followers,
  lag(period_web) OVER (PARTITION BY author_id ORDER BY period_web) AS previous_week,
  lag(followers) OVER (PARTITION BY author_id ORDER BY period_web) AS previous_followers,
  followers - lag(followers) OVER (PARTITION BY author_id ORDER BY period_web) AS growth
FROM c
