-- Envelopes from files, accepted pages and accepted API requests.
SELECT 'file' AS source, capture_id AS id, scrape_date, share_url, data FROM captures
UNION ALL
SELECT 'page', page_id, scrape_date, share_url, data FROM ({{page_capture_extract}}) p WHERE status = 'ok'
UNION ALL
SELECT 'api', request_id, scrape_date, share_url, data FROM ({{response_capture_extract}}) r
