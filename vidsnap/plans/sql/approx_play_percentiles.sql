-- Exact-rank (ceil(q*n)) play percentiles per week and region.
WITH r AS (SELECT period_web, region, plays_n, row_number() OVER (PARTITION BY period_web, region ORDER BY plays_n) AS rn,
                  count(*) OVER (PARTITION BY period_web, region) AS n
           FROM ({{_counted_posts}}) p WHERE plays_n IS NOT NULL)
SELECT period_web, region, max(plays_n) FILTER (WHERE rn = ceil(0.5 * n)) AS p50,
       max(plays_n) FILTER (WHERE rn = ceil(0.9 * n)) AS p90, max(plays_n) FILTER (WHERE rn = ceil(0.99 * n)) AS p99
FROM r GROUP BY ALL
