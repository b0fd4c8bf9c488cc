-- Distinct posts per week, region and hashtag.
SELECT period_web, region, tag, count(DISTINCT aweme_id)::BIGINT AS posts FROM ({{_post_tags}}) t GROUP BY ALL
