-- Objects, bytes and empty objects per stage and last dated folder.
WITH p AS (SELECT path, length, string_split(path, '/') AS parts FROM storage_objects),
f AS (SELECT path, length, split_part(path, '/', 1) AS stage,
        list_filter(parts[1:len(parts) - 1], lambda s: regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(s, '%Y-%m-%d') IS NOT NULL) AS dated
      FROM p)
SELECT stage, CASE WHEN len(dated) > 0 THEN try_strptime(dated[len(dated)], '%Y-%m-%d')::DATE END AS day,
       count(*)::BIGINT AS objects, sum(length)::BIGINT AS bytes, count(*) FILTER (WHERE length = 0)::BIGINT AS empty_objects
FROM f GROUP BY ALL
