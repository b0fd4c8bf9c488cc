-- Capture files read more than once.
SELECT file_path, count(*)::BIGINT AS copies, count(DISTINCT data)::BIGINT AS distinct_payloads,
       min(modified_at) AS first_at, max(modified_at) AS last_at
FROM captures GROUP BY file_path HAVING count(*) >= 2
