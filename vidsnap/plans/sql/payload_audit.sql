-- Capture counts per folder day and payload class.
SELECT day_date AS day, kind, count(*)::BIGINT AS captures
FROM ({{_payload_kind}}) k WHERE day_date IS NOT NULL GROUP BY ALL
