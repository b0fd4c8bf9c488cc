-- Trailing post id of every worklist URL.
SELECT pos, share_url, NULLIF(regexp_extract(share_url, '/([0-9]+)$', 1), '') AS post_id FROM manifest
