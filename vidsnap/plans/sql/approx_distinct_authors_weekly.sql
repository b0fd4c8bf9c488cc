-- Exact distinct authors per week and region (the estimate must be within 5%, exact below 100).
SELECT period_web, region, count(DISTINCT author_id)::BIGINT AS authors FROM loaded_posts GROUP BY ALL
