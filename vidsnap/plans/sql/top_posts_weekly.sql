-- Ten most-played URLs per week and region.
WITH u AS (SELECT period_web, region, share_url, max(plays_n) AS plays FROM ({{_counted_posts}}) p
           WHERE share_url IS NOT NULL GROUP BY ALL HAVING max(plays_n) IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY period_web, region ORDER BY plays DESC, share_url ASC) AS rank FROM u)
SELECT period_web, region, CAST(rank AS INTEGER) AS rank, share_url, plays FROM r WHERE rank <= 10
