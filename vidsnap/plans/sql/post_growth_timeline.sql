-- Plays gained between the fetches of a post, over files, pages and responses.
WITH decisive AS (
  {{_response_decisive}}
), fetched AS (
  SELECT share_url, modified_at AS fetched_at, data FROM captures
  UNION ALL
  SELECT p.share_url, c.fetched_at, data FROM ({{page_capture_extract}}) p JOIN page_captures c USING (page_id) WHERE status = 'ok'
  UNION ALL
  SELECT e.share_url, received_at, data FROM ({{response_capture_extract}}) e JOIN decisive d USING (request_id)
), numbered AS (
  SELECT *, row_number() OVER () AS id, regexp_extract(share_url, '/(video|photo)/([0-9]+)', 2) AS post_id FROM fetched
), counts AS (
  -- The row number stands in for the URL, so that rows can be told apart afterwards.
  WITH captures AS (SELECT id AS capture_id, 'raw/x/2000-01-03/raw_data/x.json' AS file_path, id::VARCHAR AS share_url, data FROM numbered WHERE post_id <> '')
  SELECT share_url::BIGINT AS id, stats_playCount AS plays, stats_diggCount AS likes FROM ({{_snapshot_rows_by_day}})
), instants AS (
  SELECT post_id, fetched_at, max(CASE WHEN regexp_full_match(plays, '[0-9]+') THEN TRY_CAST(plays AS BIGINT) END) AS plays,
    max(CASE WHEN regexp_full_match(likes, '[0-9]+') AND regexp_full_match(plays, '[0-9]+') AND TRY_CAST(plays AS BIGINT) IS NOT NULL THEN TRY_CAST(likes AS BIGINT) END) AS likes
  FROM counts JOIN numbered USING (id) GROUP BY post_id, fetched_at
), gains AS (
  SELECT *, plays - lag(plays) OVER w AS plays_gained, epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER w) AS micros
  FROM instants WHERE plays IS NOT NULL WINDOW w AS (PARTITION BY post_id ORDER BY fetched_at)
)
SELECT post_id, fetched_at, plays, likes, plays_gained, plays_gained / (micros / 3600000000) AS plays_per_hour FROM gains
