-- Plays and likes of distinct posts per week and region, by their latest snapshot.
WITH p AS ({{_counted_posts}}), r AS (
  SELECT *, row_number() OVER (PARTITION BY period_web, aweme_id
      ORDER BY job_date DESC NULLS LAST, plays_n DESC NULLS LAST, likes_n DESC NULLS LAST, region DESC NULLS LAST) AS rn
  FROM p WHERE aweme_id IS NOT NULL
)
SELECT period_web, region, count(*)::BIGINT AS posts, sum(plays_n)::BIGINT AS total_plays, median(plays_n)::DOUBLE AS median_plays,
       sum(likes_n)::BIGINT AS total_likes, median(likes_n)::DOUBLE AS median_likes
FROM r WHERE rn = 1 GROUP BY period_web, region
