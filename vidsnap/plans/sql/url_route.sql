-- Content type and id of every routable worklist URL.
SELECT pos, regexp_extract(share_url, '/(video|photo)/([0-9]+)', 1) AS content_type,
       regexp_extract(share_url, '/(video|photo)/([0-9]+)', 2) AS post_id
FROM manifest WHERE regexp_matches(share_url, '/(video|photo)/[0-9]+')
