WITH l AS (
  SELECT response_id - attempt + 1 AS request_id, share_url, attempt, body, received_at,
    CASE
      WHEN status IS NULL THEN 'network_error'
      WHEN status = 200 AND length(regexp_replace(coalesce(body, ''), '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) = 0 THEN 'empty'
      WHEN status = 200 AND (starts_with(regexp_replace(body, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '<!DOCTYPE html>')
                          OR starts_with(regexp_replace(body, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '<html')) THEN 'html'
      WHEN status = 200 AND NOT json_valid(body) THEN 'bad_json'
      WHEN status = 200 THEN 'ok'
      WHEN status IN (429, 503) THEN 'throttled'
      WHEN status IN (401, 403) THEN 'refused'
      ELSE 'http_error' END AS label
  FROM api_responses
), g AS (
  SELECT request_id, any_value(share_url) AS share_url,
    min(attempt) FILTER (WHERE label IN ('ok', 'refused')) AS first_final, max(attempt) AS last_attempt
  FROM l GROUP BY request_id
)
SELECT g.request_id, g.share_url, l.attempt AS attempts_used, l.label AS outcome, l.label = 'ok' AS accepted, l.body, l.received_at
FROM g JOIN l ON l.request_id = g.request_id AND l.attempt = coalesce(g.first_final, g.last_attempt)
