-- Plays joined to songs and features.
WITH p AS (
  SELECT DISTINCT listener_id, played_at, track_id, played_ts FROM plays
)
SELECT p.listener_id, p.played_at, p.played_ts, p.track_id, s.isrc, ab.mbid, ab.danceability, ab.timbre, ab.gender, ab.gender_prob
FROM p JOIN song_data s ON p.track_id = s.track_id JOIN acousticbrainz_data ab ON s.isrc = ab.isrc
