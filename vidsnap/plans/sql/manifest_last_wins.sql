-- Latest worklist row per stripped URL among rows due on 2024-09-18.
WITH m AS (
  SELECT *, regexp_replace(share_url, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS share_url_key
  FROM manifest WHERE job_date = '2024-09-18'
)
SELECT share_url_key, pos, aweme_id, job_date, period, region, first_seen_date, create_time, rescrape_3d, rescrape_7d
FROM (SELECT *, row_number() OVER (PARTITION BY share_url_key ORDER BY pos DESC) AS rn
      FROM m WHERE share_url_key IS NOT NULL AND share_url_key <> '')
WHERE rn = 1
