-- Greatest parent folder under 'export/' that is a real date.
SELECT max(CASE WHEN regexp_full_match(regexp_extract(path, '([^/]*)/[^/]*$', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(regexp_extract(path, '([^/]*)/[^/]*$', 1), '%Y-%m-%d')::DATE END) AS latest
FROM storage_objects WHERE starts_with(path, 'export/')
