-- Counts and verdict of the new items of the batch.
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
marks AS (SELECT listener_id, max(played_ts) AS mark FROM plays GROUP BY listener_id),
new AS (
  SELECT i.* FROM items i LEFT JOIN marks m ON i.listener_id = m.listener_id
  WHERE coalesce(i.track_id, '') <> '' AND i.played_ts IS NOT NULL AND (m.mark IS NULL OR i.played_ts > m.mark)
),
per_play AS (
  SELECT listener_id, played_ts,
    max(k) AS most_in_page, count(DISTINCT t) AS tracks
  FROM (SELECT listener_id, played_ts, fetched_at, count(*) AS k, min(track_id) AS t FROM new GROUP BY ALL
        UNION ALL SELECT listener_id, played_ts, fetched_at, 0, max(track_id) FROM new GROUP BY ALL)
  GROUP BY ALL
)
SELECT (SELECT count(*) FROM new) AS n_items,
  (SELECT count(*) FROM per_play) AS n_plays,
  (SELECT count(*) FROM per_play WHERE most_in_page > 1 OR tracks > 1) AS n_conflicts,
  CASE WHEN (SELECT count(*) FROM new) = 0 THEN 'empty'
       WHEN (SELECT count(*) FROM per_play WHERE most_in_page > 1 OR tracks > 1) > 0 THEN 'conflict'
       ELSE 'ok' END AS verdict
