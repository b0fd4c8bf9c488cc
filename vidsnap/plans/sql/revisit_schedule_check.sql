-- Worklist rows breaking the revisit schedule, with the first problem found.
WITH t AS (
  SELECT pos, period,
    CASE WHEN regexp_full_match(job_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(job_date, '%Y-%m-%d')::DATE END AS jd,
    CASE WHEN regexp_full_match(first_seen_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(first_seen_date, '%Y-%m-%d')::DATE END AS fd,
    CASE WHEN regexp_full_match(rescrape_3d, '[+-]?[0-9]+') THEN TRY_CAST(rescrape_3d AS INTEGER) END AS r3,
    CASE WHEN regexp_full_match(rescrape_7d, '[+-]?[0-9]+') THEN TRY_CAST(rescrape_7d AS INTEGER) END AS r7
  FROM manifest
), p AS (
  SELECT pos, CASE
    WHEN jd IS NULL OR fd IS NULL THEN 'bad_date'
    WHEN NOT coalesce((r3 = 1 AND r7 = 0) OR (r3 = 0 AND r7 = 1), false) THEN 'bad_flags'
    WHEN coalesce((r3 = 1 AND jd - fd <> 3) OR (r7 = 1 AND jd - fd <> 7), false) THEN 'wrong_gap'
    WHEN NOT coalesce(period = strftime(date_trunc('week', fd), '%Y-%m-%d'), false) THEN 'wrong_period'
  END AS problem FROM t
)
SELECT pos, problem FROM p WHERE problem IS NOT NULL
