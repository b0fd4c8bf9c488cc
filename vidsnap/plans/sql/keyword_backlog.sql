-- First five (keyword, page) pairs without a stored search result for korea on 2024-09-18.
WITH c AS (SELECT k.pos, k.keyword, p.page FROM search_keywords k, range(0, 5) p(page)),
t AS (SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM storage_objects s
        WHERE s.path = 'search/korea/2024-09-18/' || c.pos || '_' || c.page || '.json')
      ORDER BY pos, page LIMIT 5)
SELECT CAST(row_number() OVER (ORDER BY pos, page) AS INTEGER) AS rank, pos, keyword, CAST(page AS INTEGER) AS page FROM t
