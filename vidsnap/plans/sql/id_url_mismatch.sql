-- Snapshot rows of 2024-09-18 whose id is missing or not in the URL.
SELECT share_url, aweme_id FROM ({{post_snapshots}}) s
WHERE aweme_id IS NULL OR share_url IS NULL OR NOT contains(share_url, aweme_id)
