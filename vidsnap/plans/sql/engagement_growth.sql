-- Plays and likes on day-3 and day-7 revisits per post.
WITH a AS (
  SELECT aweme_id, max(plays_n) FILTER (WHERE rescrape_3d = 1) AS plays_3d, max(plays_n) FILTER (WHERE rescrape_7d = 1) AS plays_7d,
         max(likes_n) FILTER (WHERE rescrape_3d = 1) AS likes_3d, max(likes_n) FILTER (WHERE rescrape_7d = 1) AS likes_7d
  FROM ({{_counted_posts}}) p WHERE aweme_id IS NOT NULL GROUP BY aweme_id
)
SELECT aweme_id, plays_3d, plays_7d, likes_3d, likes_7d,
       CASE WHEN plays_3d <> 0 THEN plays_7d::DOUBLE / plays_3d END AS play_growth
FROM a WHERE plays_3d IS NOT NULL AND plays_7d IS NOT NULL
