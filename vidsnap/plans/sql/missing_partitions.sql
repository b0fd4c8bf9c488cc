-- Day folders under 'raw/' missing under 'transform/', from 2024-09-02 on.
WITH s AS (SELECT DISTINCT regexp_extract(substr(path, 5), '^([^/]*/[^/]*/)', 1) AS folder FROM storage_objects WHERE starts_with(path, 'raw/')),
     d AS (SELECT DISTINCT regexp_extract(substr(path, 11), '^([^/]*/[^/]*/)', 1) AS folder FROM storage_objects WHERE starts_with(path, 'transform/'))
SELECT folder FROM s WHERE folder <> '' AND substr(folder, 1, 10) >= '2024-09-02'
  AND folder NOT IN (SELECT folder FROM d WHERE folder <> '')
