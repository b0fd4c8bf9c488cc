-- Every value of every valid document with its path and type, found level by
-- level; of members with one name the last counts.
WITH RECURSIVE dated AS (
  SELECT capture_id, data, CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(day, '%Y-%m-%d')::DATE END AS day
  FROM (SELECT *, regexp_extract(file_path, '^raw/[^/]*/([^/]*)/raw_data/[^/]*$', 1) AS day FROM captures)
), documents AS (
  SELECT capture_id, day, data::JSON AS value FROM dated WHERE day IS NOT NULL AND json_valid(data)
), found AS (
  SELECT capture_id, day, '' AS path, value FROM documents
  UNION ALL
  SELECT capture_id, day, path || '/' || name, unnest(below)
  FROM (
    SELECT capture_id, day, path, replace(replace(key, '~', '~0'), '/', '~1') AS name, [json_extract(value, '$."' || key || '"')] AS below
    FROM (SELECT *, unnest(list_distinct(json_keys(value))) AS key FROM found WHERE json_type(value) = 'OBJECT')
    UNION ALL
    SELECT capture_id, day, path, '[]', json_extract(value, '$[*]') FROM found WHERE json_type(value) = 'ARRAY'
  )
), typed AS (
  SELECT DISTINCT capture_id, day, path, CASE json_type(value)
    WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS type
  FROM found
), totals AS (
  SELECT day, count(*) AS n FROM documents GROUP BY day
)
SELECT t.day, path, type, count(*) AS captures, count(*) / any_value(n) AS share FROM typed t JOIN totals USING (day) GROUP BY t.day, path, type
