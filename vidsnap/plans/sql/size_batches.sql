-- Chunks of 2100 captures in id order, folded into batches that close once
-- their byte sum reaches 104857600.
WITH RECURSIVE r AS (
  SELECT capture_id, strlen(data) AS bytes, ((row_number() OVER (ORDER BY capture_id)) - 1) // 2100 AS chunk FROM captures
), ch AS (
  SELECT chunk, sum(bytes) AS cb FROM r GROUP BY chunk
), fold AS (
  SELECT chunk, 0::BIGINT AS batch, cb AS acc FROM ch WHERE chunk = 0
  UNION ALL
  SELECT ch.chunk,
         CASE WHEN f.acc >= 104857600 THEN f.batch + 1 ELSE f.batch END,
         CASE WHEN f.acc >= 104857600 THEN ch.cb ELSE f.acc + ch.cb END
  FROM fold f JOIN ch ON ch.chunk = f.chunk + 1
)
SELECT r.capture_id, r.chunk::BIGINT AS chunk, f.batch::BIGINT AS batch FROM r JOIN fold f USING (chunk)
