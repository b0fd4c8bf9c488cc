-- Captures written at or after the end of their folder day in UTC.
SELECT capture_id, day_date AS day, modified_at,
       (epoch_us(modified_at) - epoch_us(CAST(day_date + 1 AS TIMESTAMP)))::DOUBLE / 3600000000 AS lag_hours
FROM ({{_payload_kind}}) k
WHERE day_date IS NOT NULL AND epoch_us(modified_at) >= epoch_us(CAST(day_date + 1 AS TIMESTAMP))
