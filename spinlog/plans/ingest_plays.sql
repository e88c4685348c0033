-- The plays an incremental load appends: valid plays newer than their listener's mark.
WITH pages AS (
  SELECT DISTINCT listener_id, fetched_at, body FROM play_pages
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
raw AS (
  SELECT listener_id, fetched_at, CAST(u.pos - 1 AS INTEGER) AS pos, u.item,
    CAST(json_extract(u.item, '$.track.artists') AS JSON[]) AS artists
  FROM pages, unnest(CAST(json_extract(body, '$.items') AS JSON[])) WITH ORDINALITY AS u(item, pos)
),
items AS (
  SELECT listener_id, fetched_at, pos,
    json_extract_string(item, '$.played_at') AS played_at,
    try_cast(json_extract_string(item, '$.played_at') AS TIMESTAMPTZ) AS played_ts,
    json_extract_string(item, '$.track.id') AS track_id,
    json_extract_string(item, '$.track.name') AS song_name,
    CASE WHEN len(artists) > 0 THEN json_extract_string(artists[1], '$.name') ELSE '' END AS artist_name,
    coalesce(array_to_string(list_transform(artists[2:], lambda x: json_extract_string(x, '$.name')), ', '), '') AS featured_artists,
    json_extract_string(item, '$.track.album.name') AS album_name,
    json_extract_string(item, '$.track.album.release_date') AS release_date,
    CAST(json_extract_string(item, '$.track.duration_ms') AS BIGINT) AS duration_ms,
    CAST(coalesce(round_even(CAST(json_extract_string(item, '$.track.duration_ms') AS DECIMAL(20, 0)) / 1000, 0), 0) AS INTEGER) AS duration_sec,
    CASE WHEN len(artists) > 0 THEN json_extract_string(artists[1], '$.id') ELSE '' END AS artist_id,
    json_extract_string(item, '$.track.external_urls.spotify') AS spotify_url,
    json_extract_string(item, '$.track.external_ids.isrc') AS isrc
  FROM raw
),
collapsed AS (
  SELECT listener_id, played_ts,
    arg_min(played_at, (fetched_at, pos)) AS played_at,
    arg_min(track_id, (fetched_at, pos)) AS track_id
  FROM items WHERE coalesce(track_id, '') <> '' AND played_ts IS NOT NULL
  GROUP BY listener_id, played_ts
),
marks AS (SELECT listener_id, max(played_ts) AS mark FROM plays GROUP BY listener_id),
new_plays AS (
  SELECT c.* FROM collapsed c LEFT JOIN marks m ON c.listener_id = m.listener_id
  WHERE m.mark IS NULL OR c.played_ts > m.mark
)
SELECT listener_id, played_at, track_id, played_ts, CAST(played_ts AT TIME ZONE 'UTC' AS DATE) AS play_date FROM new_plays
