-- Accepted API bodies as envelopes; unroutable URLs and {} bodies dropped.
SELECT request_id, share_url, strftime(received_at, '%Y-%m-%d') AS scrape_date, body AS data
FROM ({{_response_decisive}}) d
WHERE accepted AND regexp_matches(share_url, '/(video|photo)/[0-9]+')
  AND NOT coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' AND len(json_keys(CASE WHEN json_valid(body) THEN body END)) = 0, false)
