-- First storage error text found in each image body.
WITH r AS (SELECT media_id, CASE
    WHEN contains(content::VARCHAR, 'Bad URL timestamp') THEN 'Bad URL timestamp'
    WHEN contains(content::VARCHAR, 'URL signature expired') THEN 'URL signature expired'
    WHEN contains(content::VARCHAR, 'Access Denied') THEN 'Access Denied' END AS reason FROM media_files)
SELECT media_id, reason, reason IS NULL AS accepted FROM r
