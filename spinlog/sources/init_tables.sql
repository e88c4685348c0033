-- Table creation over the seven held tables, then over an empty catalog.
SELECT 'plays' AS table_name, true AS existing, count(*) AS rows FROM plays
UNION ALL
SELECT 'song_data' AS table_name, true AS existing, count(*) AS rows FROM song_data
UNION ALL
SELECT 'artist_data' AS table_name, true AS existing, count(*) AS rows FROM artist_data
UNION ALL
SELECT 'genres' AS table_name, true AS existing, count(*) AS rows FROM genres
UNION ALL
SELECT 'acousticbrainz_data' AS table_name, true AS existing, count(*) AS rows FROM acousticbrainz_data
UNION ALL
SELECT 'failed_isrcs' AS table_name, true AS existing, count(*) AS rows FROM failed_isrcs
UNION ALL
SELECT 'invalid_mbids' AS table_name, true AS existing, count(*) AS rows FROM invalid_mbids
UNION ALL
SELECT 'plays', false, 0
UNION ALL
SELECT 'song_data', false, 0
UNION ALL
SELECT 'artist_data', false, 0
UNION ALL
SELECT 'genres', false, 0
UNION ALL
SELECT 'acousticbrainz_data', false, 0
UNION ALL
SELECT 'failed_isrcs', false, 0
UNION ALL
SELECT 'invalid_mbids', false, 0
