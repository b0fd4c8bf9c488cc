-- Due posts with the stages they passed and the one they got lost at.
WITH due AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(job_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(job_date, '%Y-%m-%d')::DATE END AS job_date,
    nullif(regexp_extract(regexp_replace(share_url, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '/([0-9]+)$', 1), '') AS post_id
  FROM manifest
), files AS (
  SELECT path FROM storage_objects WHERE length > 0
), loads AS (
  SELECT job_date, aweme_id AS post_id FROM loaded_posts
  UNION ALL
  SELECT job_date, regexp_extract(regexp_replace(share_url, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '/([0-9]+)$', 1) FROM loaded_posts
), traced AS (
  SELECT *, strftime(date_trunc('week', job_date), '%Y-%m-%d') || '/' || strftime(job_date, '%Y-%m-%d') AS folder
  FROM due WHERE job_date IS NOT NULL AND post_id IS NOT NULL
), judged AS (
  SELECT job_date, post_id,
    EXISTS (SELECT 1 FROM files WHERE path = 'raw/' || folder || '/raw_data/' || post_id || '.json') AS captured,
    EXISTS (SELECT 1 FROM files WHERE path = 'transform/' || folder || '/transform_data/' || post_id || '.json') AS transformed,
    EXISTS (SELECT 1 FROM loads l WHERE l.job_date = t.job_date AND l.post_id = t.post_id) AS loaded
  FROM traced t
)
SELECT *, CASE WHEN loaded THEN NULL WHEN transformed THEN 'load' WHEN captured THEN 'transform' ELSE 'capture' END AS lost_at FROM judged
