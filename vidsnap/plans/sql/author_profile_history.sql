-- Runs of equal profiles over each author's job dates.
WITH days AS (
  SELECT author_id, job_date, author_uniqueId, author_nickname, author_verified FROM loaded_posts
  WHERE author_id IS NOT NULL AND job_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY author_id, job_date
    ORDER BY author_uniqueId DESC NULLS LAST, author_nickname DESC NULLS LAST, author_verified DESC NULLS LAST) = 1
), starts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER w AS day_number, lag(author_uniqueId) OVER w AS u, lag(author_nickname) OVER w AS n, lag(author_verified) OVER w AS v
    FROM days WINDOW w AS (PARTITION BY author_id ORDER BY job_date)
  ) WHERE day_number = 1 OR u IS DISTINCT FROM author_uniqueId OR n IS DISTINCT FROM author_nickname OR v IS DISTINCT FROM author_verified
)
SELECT author_id, row_number() OVER w AS version, author_uniqueId, author_nickname, author_verified,
       job_date AS valid_from, lead(job_date) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY author_id ORDER BY job_date)
