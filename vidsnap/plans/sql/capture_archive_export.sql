-- Captures with a valid day.  Chunks of 2100 rows of a day are folded into
-- batches that close once their byte sum reaches 104857600.
WITH RECURSIVE dated AS (
  SELECT *, CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(day, '%Y-%m-%d')::DATE END AS export_date
  FROM (SELECT *, regexp_extract(file_path, '^raw/[^/]*/([^/]*)/raw_data/[^/]*$', 1) AS day FROM captures)
), r AS (
  SELECT *, (row_number() OVER (PARTITION BY export_date ORDER BY capture_id) - 1) // 2100 AS chunk FROM dated WHERE export_date IS NOT NULL
), ch AS (
  SELECT export_date, chunk, sum(strlen(data)) AS cb FROM r GROUP BY ALL
), fold AS (
  SELECT export_date, chunk, 0::BIGINT AS batch, cb AS acc FROM ch WHERE chunk = 0
  UNION ALL
  SELECT ch.export_date, ch.chunk, CASE WHEN f.acc >= 104857600 THEN f.batch + 1 ELSE f.batch END,
         CASE WHEN f.acc >= 104857600 THEN ch.cb ELSE f.acc + ch.cb END
  FROM fold f JOIN ch ON ch.chunk = f.chunk + 1 AND ch.export_date = f.export_date
)
SELECT export_date, f.batch, capture_id, file_path, modified_at, scrape_date, share_url, data FROM r JOIN fold f USING (export_date, chunk)
