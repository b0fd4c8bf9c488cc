-- Each photo API request with its decisive attempt.
SELECT request_id, share_url, CAST(attempts_used AS INTEGER) AS attempts_used, outcome, accepted FROM ({{_response_decisive}}) d
