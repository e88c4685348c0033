-- Plays per UTC hour and genre.
WITH p AS (
  SELECT DISTINCT listener_id, played_at, track_id, played_ts FROM plays
),
gc AS (
  SELECT CAST(hour(p.played_ts AT TIME ZONE 'UTC') AS INTEGER) AS hour, g.genre, count(*) AS plays
  FROM p
  JOIN song_data s ON p.track_id = s.track_id
  JOIN (SELECT DISTINCT artist_id, genre FROM genres) g ON s.artist_id = g.artist_id
  GROUP BY 1, 2
)
SELECT hour, genre, plays FROM gc
