-- Posts by week of first sighting: up on day 3 and day 7, and taken down between.
WITH posts AS (
  SELECT post_id,
    date_trunc('week', min(CASE WHEN regexp_full_match(first_seen_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(first_seen_date, '%Y-%m-%d')::DATE END))::DATE AS period,
    coalesce(bool_or(rescrape_3d = '1' AND outcome = 'captured'), false) AS up_3d,
    coalesce(bool_or(rescrape_7d = '1' AND outcome = 'captured'), false) AS up_7d,
    coalesce(bool_or(rescrape_7d = '1' AND outcome = 'unavailable'), false) AS gone_7d
  FROM ({{_visit_outcomes}}) WHERE post_id IS NOT NULL GROUP BY post_id
), weeks AS (
  SELECT period, count(*) AS posts, count_if(up_3d) AS up_3d, count_if(up_7d) AS up_7d,
         count_if(up_3d AND NOT up_7d AND gone_7d) AS removed, count_if(up_3d AND up_7d) AS stayed
  FROM posts WHERE period IS NOT NULL GROUP BY period
)
SELECT period, posts, up_3d, up_7d, removed, CASE WHEN removed + stayed > 0 THEN removed / (removed + stayed) END AS removal_rate FROM weeks
