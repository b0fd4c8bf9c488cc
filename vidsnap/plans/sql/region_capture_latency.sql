-- Due URLs, captured URLs and first-capture delay per region and job date
-- (median at exact rank ceil(n/2) among captured URLs).
WITH due AS (
  SELECT DISTINCT try_strptime(job_date, '%Y-%m-%d')::DATE AS job_date, region,
         NULLIF(regexp_replace(share_url, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS url_key
  FROM manifest WHERE regexp_full_match(job_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), d AS (SELECT * FROM due WHERE job_date IS NOT NULL AND url_key IS NOT NULL),
caps AS (
  SELECT try_strptime(regexp_extract(file_path, '^raw/[^/]*/([^/]*)/raw_data/[^/]*$', 1), '%Y-%m-%d')::DATE AS job_date,
         share_url AS url_key, min(modified_at) AS first_at
  FROM captures WHERE regexp_full_match(regexp_extract(file_path, '^raw/[^/]*/([^/]*)/raw_data/[^/]*$', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  GROUP BY ALL
), j AS (
  SELECT d.region, d.job_date, c.first_at,
         (epoch_us(c.first_at) - epoch_us(CAST(d.job_date AS TIMESTAMP)))::DOUBLE / 3600000000 AS h
  FROM d LEFT JOIN caps c ON c.job_date = d.job_date AND c.url_key = d.url_key
), r AS (
  SELECT *, row_number() OVER (PARTITION BY region, job_date ORDER BY h) AS rn,
         count(h) OVER (PARTITION BY region, job_date) AS n FROM j
)
SELECT region, job_date, count(*)::BIGINT AS due, count(first_at)::BIGINT AS captured,
       max(h) FILTER (WHERE rn = ceil(0.5 * n)) AS median_hours, max(h) AS max_hours
FROM r GROUP BY ALL
