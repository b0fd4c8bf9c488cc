-- Due, captured and pending posts for every valid job date.
WITH d AS (
  SELECT DISTINCT try_strptime(job_date, '%Y-%m-%d')::DATE AS job_date,
         regexp_replace(share_url, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS url_key
  FROM manifest WHERE regexp_full_match(job_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND share_url IS NOT NULL
), k AS (
  SELECT *, NULLIF(regexp_extract(url_key, '/([0-9]+)$', 1), '') AS post_id FROM d
  WHERE job_date IS NOT NULL AND url_key <> ''
), c AS (
  SELECT k.*, EXISTS (SELECT 1 FROM storage_objects s WHERE s.length > 0 AND s.path =
      'raw/' || strftime(date_trunc('week', k.job_date), '%Y-%m-%d') || '/' || strftime(k.job_date, '%Y-%m-%d')
      || '/raw_data/' || k.post_id || '.json') AS captured FROM k
)
, days AS (
  SELECT DISTINCT try_strptime(job_date, '%Y-%m-%d')::DATE AS job_date FROM manifest
  WHERE regexp_full_match(job_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(job_date, '%Y-%m-%d') IS NOT NULL
)
SELECT job_date, count(url_key)::BIGINT AS due, count(*) FILTER (WHERE captured)::BIGINT AS captured,
       (count(url_key) - count(*) FILTER (WHERE captured))::BIGINT AS pending,
       (count(*) FILTER (WHERE captured))::DOUBLE / nullif(count(url_key), 0) AS coverage
FROM days LEFT JOIN c USING (job_date) GROUP BY job_date
