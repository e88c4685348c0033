-- Violations of the stored tables' key, uniqueness and foreign-key rules.
SELECT 'plays' AS table_name, 'primary_key' AS rule,
  (SELECT count(*) FROM plays WHERE listener_id IS NULL OR played_at IS NULL)
  + (SELECT count(*) - count(DISTINCT (listener_id, played_at)) FROM plays WHERE listener_id IS NOT NULL AND played_at IS NOT NULL) AS violations
UNION ALL SELECT 'song_data', 'primary_key',
  (SELECT count(*) FILTER (WHERE track_id IS NULL) + count(track_id) - count(DISTINCT track_id) FROM song_data)
UNION ALL SELECT 'artist_data', 'primary_key',
  (SELECT count(*) FILTER (WHERE artist_id IS NULL) + count(artist_id) - count(DISTINCT artist_id) FROM artist_data)
UNION ALL SELECT 'genres', 'primary_key',
  (SELECT count(*) FROM genres WHERE artist_id IS NULL OR genre IS NULL)
  + (SELECT count(*) - count(DISTINCT (artist_id, genre)) FROM genres WHERE artist_id IS NOT NULL AND genre IS NOT NULL)
UNION ALL SELECT 'acousticbrainz_data', 'primary_key',
  (SELECT count(*) FILTER (WHERE isrc IS NULL) + count(isrc) - count(DISTINCT isrc) FROM acousticbrainz_data)
UNION ALL SELECT 'failed_isrcs', 'primary_key',
  (SELECT count(*) FILTER (WHERE isrc IS NULL) + count(isrc) - count(DISTINCT isrc) FROM failed_isrcs)
UNION ALL SELECT 'invalid_mbids', 'primary_key',
  (SELECT count(*) FILTER (WHERE mbid IS NULL) + count(mbid) - count(DISTINCT mbid) FROM invalid_mbids)
UNION ALL SELECT 'acousticbrainz_data', 'unique_mbid',
  (SELECT count(mbid) - count(DISTINCT mbid) FROM acousticbrainz_data)
UNION ALL SELECT 'genres', 'foreign_key',
  (SELECT count(*) FROM genres g WHERE g.artist_id IS NOT NULL AND g.artist_id NOT IN (SELECT artist_id FROM artist_data WHERE artist_id IS NOT NULL))
