-- Items without a usable track ID, with the reason.
WITH pages AS (
  SELECT DISTINCT listener_id, fetched_at, body FROM play_pages
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
items AS (
  SELECT listener_id, fetched_at, CAST(u.pos - 1 AS INTEGER) AS pos, u.item,
    json_extract_string(u.item, '$.played_at') AS played_at,
    json_extract_string(u.item, '$.track.id') AS track_id,
    try_cast(json_extract_string(u.item, '$.played_at') AS TIMESTAMPTZ) AS played_ts
  FROM pages, unnest(CAST(json_extract(body, '$.items') AS JSON[])) WITH ORDINALITY AS u(item, pos)
)
SELECT listener_id, fetched_at, pos, played_at,
  CASE WHEN json_extract_string(item, '$.track') IS NULL THEN 'no_track'
       WHEN track_id IS NULL THEN 'no_id'
       ELSE 'empty_id' END AS reason
FROM items
WHERE json_extract_string(item, '$.track') IS NULL OR track_id IS NULL OR track_id = ''
