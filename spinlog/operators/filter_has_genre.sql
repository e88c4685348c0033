-- Plays whose artist has a non-empty genre column.
WITH p AS (
  SELECT DISTINCT listener_id, played_at, track_id, played_ts FROM plays
)
SELECT p.listener_id, p.played_at, p.played_ts, a.artist_genre
FROM p JOIN song_data s ON p.track_id = s.track_id JOIN artist_data a ON s.artist_id = a.artist_id
WHERE a.artist_genre <> ''
