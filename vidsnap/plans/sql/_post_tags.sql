SELECT DISTINCT period_web, region, aweme_id, unnest(list_distinct(list_filter(
    list_concat(regexp_extract_all(coalesce("desc", ''), '#([^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+)', 1),
                regexp_extract_all(coalesce("desc", ''), '#([\p{L}\p{N}_]+)', 1)),
    lambda t: length(t) - length(replace(t, '#', '')) < 2))) AS tag
FROM loaded_posts
