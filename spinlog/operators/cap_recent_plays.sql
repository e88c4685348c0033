-- At most the 50 newest plays of each listener.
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
),
plays_ AS (
  SELECT listener_id, played_ts,
    arg_min(played_at, (fetched_at, pos)) AS played_at,
    arg_min(track_id, (fetched_at, pos)) AS track_id
  FROM items WHERE coalesce(track_id, '') <> '' AND played_ts IS NOT NULL
  GROUP BY listener_id, played_ts
)
SELECT listener_id, played_ts, played_at, track_id FROM (
  SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY played_ts DESC) AS rn FROM plays_
) WHERE rn <= 50
