-- Week label, table suffix and folder of each valid job date.
WITH d AS (SELECT DISTINCT try_strptime(job_date, '%Y-%m-%d')::DATE AS job_date FROM manifest
           WHERE regexp_full_match(job_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
SELECT job_date, strftime(date_trunc('week', job_date), '%Y-%m-%d') AS week_label,
       strftime(date_trunc('week', job_date), '%Y%m%d') AS table_suffix,
       strftime(date_trunc('week', job_date), '%Y-%m-%d') || '/' || strftime(job_date, '%Y-%m-%d') AS folder
FROM d WHERE job_date IS NOT NULL
