-- First date-shaped text in each object path.
SELECT path, NULLIF(regexp_extract(path, '[0-9]{4}-[0-9]{2}-[0-9]{2}', 0), '') AS name_date FROM storage_objects
