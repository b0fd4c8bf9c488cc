-- Every worklist row typed leniently with a reject reason for unusable rows.
WITH t AS (
  SELECT pos,
    CASE WHEN regexp_full_match(job_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(job_date, '%Y-%m-%d')::DATE END AS job_date,
    period, aweme_id, share_url,
    NULLIF(regexp_replace(share_url, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS share_url_key,
    region,
    CASE WHEN regexp_full_match(first_seen_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(first_seen_date, '%Y-%m-%d')::DATE END AS first_seen_date,
    CASE WHEN regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
      THEN try_strptime(substr(create_time, 1, 19), '%Y-%m-%dT%H:%M:%S')
           + to_microseconds(CAST(rpad(coalesce(regexp_extract(create_time, '\.([0-9]+)$', 1), ''), 6, '0') AS BIGINT)) END AS create_time,
    CASE WHEN regexp_full_match(rescrape_3d, '[+-]?[0-9]+') THEN TRY_CAST(rescrape_3d AS TINYINT) END AS rescrape_3d,
    CASE WHEN regexp_full_match(rescrape_7d, '[+-]?[0-9]+') THEN TRY_CAST(rescrape_7d AS TINYINT) END AS rescrape_7d
  FROM manifest
)
SELECT *, CASE WHEN share_url_key IS NULL THEN 'no_url' WHEN job_date IS NULL THEN 'bad_job_date' END AS reject_reason FROM t
