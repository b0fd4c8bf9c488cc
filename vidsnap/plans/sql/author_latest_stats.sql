-- Latest job date, greatest follower count on it, and distinct posts per author.
WITH p AS (SELECT * FROM ({{_counted_posts}}) c WHERE author_id IS NOT NULL),
l AS (SELECT author_id, max(job_date) AS last_job_date, count(DISTINCT aweme_id)::BIGINT AS posts FROM p GROUP BY author_id)
SELECT l.author_id, l.last_job_date,
  (SELECT max(followers_n) FROM p WHERE p.author_id = l.author_id
     AND (p.job_date = l.last_job_date OR l.last_job_date IS NULL)) AS followers, l.posts
FROM l
