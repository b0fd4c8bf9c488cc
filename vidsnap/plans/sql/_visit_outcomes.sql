-- Due visits with what the latest capture of their file shows.
WITH latest AS (
  SELECT * FROM captures QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY modified_at DESC, capture_id DESC) = 1
), outcomes AS (
  WITH captures AS (SELECT * FROM latest)
  SELECT file_path, capture_id, CASE WHEN kind <> 'other' THEN kind WHEN rejected THEN 'rejected' WHEN NOT has_post THEN 'no_post' ELSE 'captured' END AS outcome
  FROM ({{_judged_captures}})
), due AS (
  SELECT pos, first_seen_date, rescrape_3d, rescrape_7d,
    CASE WHEN regexp_full_match(job_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(job_date, '%Y-%m-%d')::DATE END AS job_date,
    regexp_replace(share_url, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS url
  FROM manifest
), visits AS (
  SELECT *, NULLIF(regexp_extract(url, '/([0-9]+)$', 1), '') AS post_id FROM due WHERE job_date IS NOT NULL AND url <> ''
)
SELECT pos, job_date, post_id, CASE WHEN post_id IS NULL THEN 'no_id' ELSE coalesce(outcome, 'missing') END AS outcome, capture_id,
       first_seen_date, rescrape_3d, rescrape_7d
FROM visits LEFT JOIN outcomes ON file_path = 'raw/' || strftime(date_trunc('week', job_date), '%Y-%m-%d') || '/' || strftime(job_date, '%Y-%m-%d') || '/raw_data/' || post_id || '.json'
