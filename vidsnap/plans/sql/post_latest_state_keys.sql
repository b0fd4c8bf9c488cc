-- Latest snapshot per URL over the weekly table and the snapshots of 2024-10-08;
-- ties beyond job date and plays are broken arbitrarily, so only the key and
-- the ordering values are compared.
WITH c AS (
  SELECT share_url, job_date, CASE WHEN regexp_full_match(stats_playCount, '[0-9]+') THEN TRY_CAST(stats_playCount AS BIGINT) END AS plays
  FROM loaded_posts WHERE share_url IS NOT NULL
  UNION ALL
  SELECT share_url, job_date, CASE WHEN regexp_full_match(stats_playCount, '[0-9]+') THEN TRY_CAST(stats_playCount AS BIGINT) END
  FROM ({{post_snapshots}}) s WHERE share_url IS NOT NULL
)
SELECT share_url, arg_max_null(job_date, (job_date IS NOT NULL, job_date, plays IS NOT NULL, plays)) AS job_date,
       arg_max_null(plays, (job_date IS NOT NULL, job_date, plays IS NOT NULL, plays)) AS plays
FROM c GROUP BY share_url
