-- The hour-of-day report after one ingest run and one enrichment run.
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
pages_all AS (
  SELECT listener_id, fetched_at, body FROM play_pages
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
raw_all AS (
  SELECT listener_id, fetched_at, CAST(u.pos - 1 AS INTEGER) AS pos, u.item,
    CAST(json_extract(u.item, '$.track.artists') AS JSON[]) AS artists
  FROM pages_all, unnest(CAST(json_extract(body, '$.items') AS JSON[])) WITH ORDINALITY AS u(item, pos)
),
items_all AS (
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
  FROM raw_all
),
marks AS (SELECT listener_id, max(played_ts) AS mark FROM plays GROUP BY listener_id),
new_items AS (
  SELECT i.* FROM items i LEFT JOIN marks m ON i.listener_id = m.listener_id
  WHERE coalesce(i.track_id, '') <> '' AND i.played_ts IS NOT NULL AND (m.mark IS NULL OR i.played_ts > m.mark)
),
new_plays AS (SELECT DISTINCT listener_id, played_ts FROM new_items),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY played_ts, listener_id, fetched_at, pos) AS rn FROM new_items
  ) WHERE rn = 1
),
songs AS (
  SELECT * FROM firsts WHERE track_id NOT IN (SELECT track_id FROM song_data WHERE track_id IS NOT NULL)
),
new_artists AS (
  SELECT artist_id FROM (
    SELECT artist_id, row_number() OVER (PARTITION BY artist_id ORDER BY played_ts, listener_id, fetched_at, pos) AS rn2 FROM songs
  ) WHERE rn2 = 1 AND artist_id NOT IN (SELECT artist_id FROM artist_data WHERE artist_id IS NOT NULL)
),
apages AS (
  SELECT fetched_at, body FROM artist_pages WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
entries AS (
  SELECT fetched_at, json_extract_string(a, '$.id') AS artist_id,
    list_filter(coalesce(CAST(json_extract(a, '$.genres') AS VARCHAR[]), []), lambda g: g IS NOT NULL) AS genres
  FROM apages, unnest(CAST(json_extract(body, '$.artists') AS JSON[])) AS t(a)
  WHERE json_type(a) = 'OBJECT' AND json_extract_string(a, '$.id') IS NOT NULL
),
latest AS (
  SELECT artist_id, list_distinct_keep_first AS genres FROM (
    SELECT artist_id, genres AS list_distinct_keep_first,
      row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at DESC, genres) AS rn
    FROM entries
  ) WHERE rn = 1
),
batch AS (SELECT DISTINCT artist_id FROM items WHERE coalesce(track_id, '') <> '' AND coalesce(artist_id, '') <> ''),
pairs AS (SELECT DISTINCT l.artist_id, unnest(l.genres) AS genre FROM latest l JOIN batch b ON l.artist_id = b.artist_id),
new_genre_rows AS (
  SELECT artist_id, genre FROM pairs
  WHERE NOT EXISTS (SELECT 1 FROM genres g WHERE g.artist_id = pairs.artist_id AND g.genre = pairs.genre)
    AND (artist_id IN (SELECT artist_id FROM artist_data) OR artist_id IN (SELECT artist_id FROM new_artists))
),
song_data2 AS (SELECT track_id, isrc FROM song_data UNION ALL SELECT track_id, isrc FROM songs),
pending AS (
  SELECT DISTINCT s.isrc FROM song_data2 s
  WHERE s.isrc IS NOT NULL
    AND s.isrc NOT IN (SELECT isrc FROM acousticbrainz_data WHERE isrc IS NOT NULL)
    AND s.isrc NOT IN (SELECT isrc FROM failed_isrcs WHERE isrc IS NOT NULL)
    AND s.isrc NOT IN (SELECT isrc FROM invalid_mbids WHERE isrc IS NOT NULL)
),
rec AS (
  SELECT DISTINCT isrc, attempt, status,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN CAST(json_extract(body, '$.recordings') AS JSON[]) END AS recs
  FROM recording_lookups WHERE isrc IN (SELECT isrc FROM pending)
),
rdec AS (SELECT isrc, min(attempt) AS attempt FROM rec WHERE status <> 429 GROUP BY isrc),
resolved AS (
  SELECT rec.isrc, json_extract_string(rec.recs[1], '$.id') AS mbid
  FROM rec JOIN rdec USING (isrc, attempt) WHERE rec.status = 200 AND len(rec.recs) > 0
),
kept AS (SELECT mbid, max(isrc) AS isrc FROM resolved WHERE mbid IS NOT NULL GROUP BY mbid),
fl AS (
  SELECT mbid, attempt, status, any_value(body) AS body FROM feature_lookups WHERE mbid IS NOT NULL AND mbid <> '' GROUP BY ALL
),
fdec AS (SELECT mbid, min(attempt) AS attempt FROM fl WHERE status <> 429 GROUP BY mbid),
fd AS (SELECT fl.* FROM fl JOIN fdec USING (mbid, attempt)),
feature_rows AS (
SELECT k.isrc, k.mbid,
  CASE WHEN fd.status = 200 AND json_valid(fd.body) THEN json_extract_string(fd.body, '$.highlevel.danceability.value') END AS danceability,
  CASE WHEN fd.status = 200 AND json_valid(fd.body) THEN json_extract_string(fd.body, '$.highlevel.voice_instrumental.value') END AS instrumentality,
  CASE WHEN fd.status = 200 AND json_valid(fd.body) THEN CAST(json_extract_string(fd.body, '$.highlevel.voice_instrumental.probability') AS FLOAT) END AS instrumentality_prob,
  CASE WHEN fd.status = 200 AND json_valid(fd.body) THEN json_extract_string(fd.body, '$.highlevel.gender.value') END AS gender,
  CASE WHEN fd.status = 200 AND json_valid(fd.body) THEN CAST(json_extract_string(fd.body, '$.highlevel.gender.probability') AS FLOAT) END AS gender_prob,
  CASE WHEN fd.status = 200 AND json_valid(fd.body) THEN json_extract_string(fd.body, '$.highlevel.timbre.value') END AS timbre,
  CASE WHEN fd.status = 200 AND json_valid(fd.body) THEN json_extract_string(fd.body, '$.highlevel.tonal_atonal.value') END AS tonality
FROM kept k JOIN fd ON k.mbid = fd.mbid
WHERE fd.status <> 404
  AND k.mbid NOT IN (SELECT mbid FROM acousticbrainz_data WHERE mbid IS NOT NULL)
  AND k.mbid NOT IN (SELECT mbid FROM invalid_mbids WHERE mbid IS NOT NULL)
),
failed_rows AS (
  SELECT d.isrc FROM rec d JOIN rdec USING (isrc, attempt)
  WHERE d.status <> 200 OR coalesce(len(d.recs), 0) = 0
),
invalid_rows AS (
  SELECT k.mbid, k.isrc FROM kept k JOIN fd ON k.mbid = fd.mbid WHERE fd.status = 404
    AND k.mbid NOT IN (SELECT mbid FROM acousticbrainz_data WHERE mbid IS NOT NULL)
    AND k.mbid NOT IN (SELECT mbid FROM invalid_mbids WHERE mbid IS NOT NULL)
),
settled AS (
  SELECT isrc FROM feature_rows UNION SELECT isrc FROM failed_rows UNION SELECT isrc FROM invalid_rows
),
appended_plays AS (
  SELECT listener_id, played_ts,
    arg_min(played_at, (fetched_at, pos)) AS played_at,
    arg_min(track_id, (fetched_at, pos)) AS track_id
  FROM new_items GROUP BY listener_id, played_ts
),
plays2 AS (
  SELECT listener_id, played_at, track_id, played_ts FROM plays
  UNION ALL SELECT listener_id, played_at, track_id, played_ts FROM appended_plays
),
songs2 AS (
  SELECT track_id, isrc, artist_id FROM song_data UNION ALL SELECT track_id, isrc, artist_id FROM songs
),
features2 AS (
  SELECT isrc, danceability, timbre, gender, gender_prob FROM acousticbrainz_data
  UNION ALL SELECT isrc, danceability, timbre, gender, gender_prob FROM feature_rows
),
genres2 AS (SELECT artist_id, genre FROM genres UNION ALL SELECT artist_id, genre FROM new_genre_rows),
p AS (
  SELECT DISTINCT listener_id, played_at, track_id, played_ts FROM plays2
),
ph AS (
  SELECT listener_id, played_at, track_id, CAST(hour(played_ts AT TIME ZONE 'UTC') AS INTEGER) AS h FROM p
),
scored AS (
  SELECT ph.h, ab.danceability, ab.timbre, ab.gender, CAST(ab.gender_prob AS DOUBLE) AS gp
  FROM ph
  JOIN songs2 s ON ph.track_id = s.track_id
  JOIN features2 ab ON s.isrc = ab.isrc
  WHERE ab.danceability IS NOT NULL AND ab.timbre IS NOT NULL
),
scores AS (
  SELECT h,
    count(*) AS entries,
    (200 * sum(CASE WHEN danceability = 'danceable' THEN 2 WHEN danceability = 'not_danceable' THEN 0 ELSE 1 END) + 2 * count(*)) // (4 * count(*)) / 100.0 AS danceability_score,
    (200 * sum(CASE WHEN timbre = 'bright' THEN 2 WHEN timbre = 'dark' THEN 0 ELSE 1 END) + 2 * count(*)) // (4 * count(*)) / 100.0 AS brightness_score,
    CAST(round(CAST(avg(CASE WHEN gender = 'male' THEN gp WHEN gender = 'female' THEN -gp ELSE 0 END) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS male_score
  FROM scored
  GROUP BY h
),
gc AS (
  SELECT ph.h, g.genre, count(*) AS c
  FROM ph
  JOIN songs2 s ON ph.track_id = s.track_id
  JOIN (SELECT DISTINCT artist_id, genre FROM genres2) g ON s.artist_id = g.artist_id
  GROUP BY ph.h, g.genre
),
top AS (
  SELECT h, genre FROM (
    SELECT h, genre, row_number() OVER (PARTITION BY h ORDER BY c DESC, genre) AS rn FROM gc
  ) WHERE rn = 1
)
SELECT CAST((scores.h + 2) % 24 AS INTEGER) AS hour_of_day, brightness_score, danceability_score,
  top.genre AS most_common_genre, male_score, entries
FROM scores LEFT JOIN top ON scores.h = top.h
ORDER BY scores.h
