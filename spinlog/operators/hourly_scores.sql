-- Mean scores and scorable plays per UTC hour.
WITH p AS (
  SELECT DISTINCT listener_id, played_at, track_id, played_ts FROM plays
)
SELECT CAST(hour(p.played_ts AT TIME ZONE 'UTC') AS INTEGER) AS hour,
  (200 * sum(CASE WHEN ab.danceability = 'danceable' THEN 2 WHEN ab.danceability = 'not_danceable' THEN 0 ELSE 1 END) + 2 * count(*)) // (4 * count(*)) / 100.0 AS danceability_score,
  (200 * sum(CASE WHEN ab.timbre = 'bright' THEN 2 WHEN ab.timbre = 'dark' THEN 0 ELSE 1 END) + 2 * count(*)) // (4 * count(*)) / 100.0 AS brightness_score,
  CAST(round(CAST(avg(CASE WHEN ab.gender = 'male' THEN CAST(ab.gender_prob AS DOUBLE)
                           WHEN ab.gender = 'female' THEN -CAST(ab.gender_prob AS DOUBLE) ELSE 0 END) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS male_score,
  count(*) AS entries
FROM p
JOIN song_data s ON p.track_id = s.track_id
JOIN acousticbrainz_data ab ON s.isrc = ab.isrc
WHERE ab.danceability IS NOT NULL AND ab.timbre IS NOT NULL
GROUP BY 1
