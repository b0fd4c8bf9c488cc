-- Child folders of 'raw/' whose first date text lies in 2024-09-09..2024-10-06.
WITH f AS (SELECT DISTINCT split_part(substr(path, 5), '/', 1) || '/' AS folder
           FROM storage_objects WHERE starts_with(path, 'raw/') AND contains(substr(path, 5), '/'))
SELECT folder, NULLIF(regexp_extract(folder, '[0-9]{4}-[0-9]{2}-[0-9]{2}', 0), '') AS folder_date FROM f
WHERE NULLIF(regexp_extract(folder, '[0-9]{4}-[0-9]{2}-[0-9]{2}', 0), '') BETWEEN '2024-09-09' AND '2024-10-06'
