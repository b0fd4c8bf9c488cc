-- Non-empty '.json' objects under 'transform/' whose name does not start with '_'.
SELECT path, length, modified_at FROM storage_objects
WHERE starts_with(path, 'transform/') AND ends_with(path, '.json') AND length > 0
  AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_')
