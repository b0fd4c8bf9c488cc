-- Usable images with the place they are exported to.
SELECT m.media_id, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS export_date,
       strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%d') || '/' || m.media_id || '.jpg' AS path, content
FROM media_files m JOIN ({{media_screen}}) s USING (media_id)
WHERE s.accepted
