-- Hashtags carried by at least 1% of a week's distinct posts, exact counts.
WITH t AS (SELECT DISTINCT period_web, aweme_id, tag FROM ({{_post_tags}}) x WHERE aweme_id IS NOT NULL),
c AS (SELECT period_web, tag, count(*) AS posts FROM t GROUP BY ALL),
n AS (SELECT period_web, count(DISTINCT aweme_id) AS n FROM loaded_posts WHERE aweme_id IS NOT NULL GROUP BY ALL)
SELECT c.period_web, c.tag, c.posts::BIGINT AS posts FROM c JOIN n USING (period_web) WHERE c.posts >= 0.01 * n.n
