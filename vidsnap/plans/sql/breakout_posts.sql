-- Day-7 plays of each post against the median of its author's other posts.
WITH posts AS (
  SELECT author_id, aweme_id, max(plays_n) AS plays FROM ({{_counted_posts}})
  WHERE rescrape_7d = 1 AND author_id IS NOT NULL AND aweme_id IS NOT NULL AND plays_n IS NOT NULL GROUP BY author_id, aweme_id
), compared AS (
  SELECT p.author_id, p.aweme_id, p.plays, count(*) AS other_posts, median(o.plays) AS typical_plays
  FROM posts p JOIN posts o ON o.author_id = p.author_id AND o.aweme_id <> p.aweme_id GROUP BY p.author_id, p.aweme_id, p.plays
)
SELECT *, plays / nullif(typical_plays, 0) AS ratio FROM compared
