-- Songs and artists that stored tables refer to but lack, and whether a landed page has them.
WITH items AS (
  SELECT listener_id, fetched_at, u.pos, u.item, try_cast(json_extract_string(u.item, '$.played_at') AS TIMESTAMPTZ) AS ts,
    json_extract_string(u.item, '$.track.id') AS track_id,
    CAST(json_extract(u.item, '$.track.artists') AS JSON[]) AS artists
  FROM play_pages, unnest(CAST(json_extract(body, '$.items') AS JSON[])) WITH ORDINALITY AS u(item, pos)
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
usable AS (
  SELECT *, json_extract_string(item, '$.track.name') AS song_name,
    CASE WHEN len(artists) > 0 THEN json_extract_string(artists[1], '$.id') ELSE '' END AS artist_id,
    CASE WHEN len(artists) > 0 THEN json_extract_string(artists[1], '$.name') ELSE '' END AS artist_name
  FROM items WHERE track_id <> '' AND ts IS NOT NULL
),
songs AS (SELECT DISTINCT track_id FROM plays ANTI JOIN song_data USING (track_id) WHERE track_id IS NOT NULL),
song_items AS (
  SELECT * FROM usable SEMI JOIN songs USING (track_id)
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY ts, listener_id, fetched_at, pos) = 1
),
named AS (SELECT artist_id FROM genres UNION SELECT artist_id FROM song_data UNION SELECT artist_id FROM song_items),
artists AS (SELECT artist_id FROM named ANTI JOIN artist_data USING (artist_id) WHERE artist_id IS NOT NULL),
artist_items AS (
  SELECT * FROM usable SEMI JOIN artists USING (artist_id)
  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY ts, listener_id, fetched_at, pos) = 1
)
SELECT 'song' AS kind, track_id AS id, CASE WHEN i.ts IS NULL THEN 'lost' ELSE 'recovered' END AS outcome, song_name AS name
FROM songs LEFT JOIN song_items i USING (track_id)
UNION ALL
SELECT 'artist', artist_id, CASE WHEN i.ts IS NULL THEN 'lost' ELSE 'recovered' END, artist_name
FROM artists LEFT JOIN artist_items i USING (artist_id)
