-- Exact-rank quantiles (rank ceil(q*n)) and maximum of write lag per folder day.
WITH l AS (
  SELECT day_date AS day, (epoch_us(modified_at) - epoch_us(CAST(day_date AS TIMESTAMP)))::DOUBLE / 3600000000 AS lag
  FROM ({{_payload_kind}}) k WHERE day_date IS NOT NULL
), r AS (
  SELECT day, lag, row_number() OVER (PARTITION BY day ORDER BY lag) AS rn, count(*) OVER (PARTITION BY day) AS n FROM l
)
SELECT day, max(lag) FILTER (WHERE rn = ceil(0.5 * n)) AS q50, max(lag) FILTER (WHERE rn = ceil(0.95 * n)) AS q95, max(lag) AS max
FROM r GROUP BY day
