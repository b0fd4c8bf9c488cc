-- Pending URLs of 2024-09-18 with shard and batch for 1 worker and batches of 5.
WITH due AS (
  SELECT pos, share_url, region, first_seen_date,
         NULLIF(regexp_extract(share_url, '/([0-9]+)$', 1), '') AS post_id
  FROM manifest WHERE job_date = '2024-09-18' AND share_url IS NOT NULL
), pend AS (
  SELECT * FROM due WHERE post_id IS NULL OR NOT EXISTS (
    SELECT 1 FROM storage_objects s
    WHERE s.path = 'raw/2024-09-16/2024-09-18/raw_data/' || due.post_id || '.json' AND s.length > 0)
), ordered AS (
  SELECT pos, share_url, CAST(row_number() OVER (ORDER BY region ASC NULLS FIRST, first_seen_date DESC NULLS LAST,
         share_url ASC NULLS FIRST, pos) - 1 AS BIGINT) AS position FROM pend
)
SELECT pos, share_url, position, CAST(position % 1 AS INTEGER) AS shard, CAST((position // 1) // 5 AS BIGINT) AS batch
FROM ordered
