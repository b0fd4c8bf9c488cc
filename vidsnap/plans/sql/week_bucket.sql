-- Monday-based week of each worklist row's first-seen date.
WITH t AS (SELECT pos, CASE WHEN regexp_full_match(first_seen_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN try_strptime(first_seen_date, '%Y-%m-%d')::DATE END AS first_seen FROM manifest)
SELECT pos, first_seen, CAST(date_trunc('week', first_seen) AS DATE) AS week FROM t
