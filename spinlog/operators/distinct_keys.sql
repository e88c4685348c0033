-- Distinct lookup keys: batch artist IDs, stored ISRCs and invalid MBIDs.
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
f AS (SELECT DISTINCT mbid, attempt, status FROM feature_lookups WHERE mbid IS NOT NULL AND mbid <> ''),
decided AS (SELECT mbid, min(attempt) AS attempt FROM f WHERE status <> 429 GROUP BY mbid)
SELECT DISTINCT 'artist_id' AS kind, artist_id AS key FROM items WHERE coalesce(track_id, '') <> '' AND coalesce(artist_id, '') <> ''
UNION
SELECT DISTINCT 'isrc', isrc FROM song_data WHERE isrc IS NOT NULL
UNION
SELECT DISTINCT 'invalid_mbid', f.mbid FROM f JOIN decided USING (mbid, attempt) WHERE f.status = 404
