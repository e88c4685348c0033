-- The exported hour-of-day report, as read back.
WITH p AS (
  SELECT DISTINCT listener_id, played_at, track_id, played_ts FROM plays
),
ph AS (
  SELECT listener_id, played_at, track_id, CAST(hour(played_ts AT TIME ZONE 'UTC') AS INTEGER) AS h FROM p
),
scored AS (
  SELECT ph.h, ab.danceability, ab.timbre, ab.gender, CAST(ab.gender_prob AS DOUBLE) AS gp
  FROM ph
  JOIN song_data s ON ph.track_id = s.track_id
  JOIN acousticbrainz_data ab ON s.isrc = ab.isrc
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
  JOIN song_data s ON ph.track_id = s.track_id
  JOIN (SELECT DISTINCT artist_id, genre FROM genres) g ON s.artist_id = g.artist_id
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
