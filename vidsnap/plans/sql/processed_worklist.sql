-- Due URLs of 2024-09-18 whose raw capture file exists and is not empty.
WITH due AS (
  SELECT pos, share_url, NULLIF(regexp_extract(share_url, '/([0-9]+)$', 1), '') AS post_id
  FROM manifest WHERE job_date = '2024-09-18' AND share_url IS NOT NULL
)
SELECT pos, share_url, post_id FROM due
WHERE EXISTS (
  SELECT 1 FROM storage_objects s
  WHERE s.path = 'raw/2024-09-16/2024-09-18/raw_data/' || due.post_id || '.json' AND s.length > 0)
