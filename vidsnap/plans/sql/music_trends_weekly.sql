-- Distinct posts and their plays per week and sound.
WITH p AS (SELECT * FROM ({{_counted_posts}}) c WHERE music_id IS NOT NULL),
pp AS (SELECT period_web, music_id, aweme_id, max(plays_n) AS plays FROM p WHERE aweme_id IS NOT NULL GROUP BY ALL),
t AS (SELECT period_web, music_id, max(music_title) AS music_title FROM p GROUP BY ALL)
SELECT t.period_web, t.music_id, t.music_title,
  (SELECT count(*) FROM pp WHERE pp.period_web = t.period_web AND pp.music_id = t.music_id)::BIGINT AS posts,
  coalesce((SELECT sum(plays) FROM pp WHERE pp.period_web = t.period_web AND pp.music_id = t.music_id), 0)::BIGINT AS plays
FROM t
