-- The earliest played item of every track.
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
SELECT track_id, listener_id, played_ts, played_at, song_name FROM (
  SELECT track_id, listener_id, played_ts, played_at, json_extract_string(item, '$.track.name') AS song_name,
    row_number() OVER (PARTITION BY track_id ORDER BY played_ts, listener_id, fetched_at, pos) AS rn
  FROM items WHERE coalesce(track_id, '') <> '' AND played_ts IS NOT NULL
) WHERE rn = 1
