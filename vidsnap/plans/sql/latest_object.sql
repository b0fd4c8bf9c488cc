-- The greatest path under 'export/'.
SELECT path, length, modified_at FROM storage_objects WHERE starts_with(path, 'export/') ORDER BY path DESC LIMIT 1
