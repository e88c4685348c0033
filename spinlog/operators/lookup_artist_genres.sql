-- The batch's first-listed artists with their newest genre lists ([] when on no page).
WITH apages AS (
  SELECT fetched_at, body FROM artist_pages WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
entries AS (
  SELECT fetched_at, json_extract_string(a, '$.id') AS artist_id,
    list_filter(coalesce(CAST(json_extract(a, '$.genres') AS VARCHAR[]), []), lambda g: g IS NOT NULL) AS genres
  FROM apages, unnest(CAST(json_extract(body, '$.artists') AS JSON[])) AS t(a)
  WHERE json_type(a) = 'OBJECT' AND json_extract_string(a, '$.id') IS NOT NULL
),
latest AS (
  SELECT artist_id, list_filter(genres, lambda x, i: list_position(genres, x) = i) AS genres FROM (
    SELECT artist_id, genres, row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at DESC, genres) AS rn
    FROM entries
  ) WHERE rn = 1
),
pages AS (
  SELECT DISTINCT listener_id, fetched_at, body FROM play_pages
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
items AS (
  SELECT json_extract_string(u.item, '$.track.id') AS track_id,
    CASE WHEN len(CAST(json_extract(u.item, '$.track.artists') AS JSON[])) > 0
         THEN json_extract_string(u.item, '$.track.artists[0].id') ELSE '' END AS artist_id
  FROM pages, unnest(CAST(json_extract(body, '$.items') AS JSON[])) AS u(item)
),
batch AS (SELECT DISTINCT artist_id FROM items WHERE coalesce(track_id, '') <> '' AND coalesce(artist_id, '') <> '')
SELECT b.artist_id, coalesce(l.genres, []) AS genres FROM batch b LEFT JOIN latest l ON b.artist_id = l.artist_id
