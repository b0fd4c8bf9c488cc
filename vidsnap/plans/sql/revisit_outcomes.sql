SELECT pos, job_date, post_id, outcome, capture_id FROM ({{_visit_outcomes}})
