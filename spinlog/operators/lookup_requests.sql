-- Request URLs of the recording lookup for the pending ISRCs.
WITH pending AS (
  SELECT DISTINCT s.isrc FROM song_data s
  WHERE s.isrc IS NOT NULL
    AND s.isrc NOT IN (SELECT isrc FROM acousticbrainz_data WHERE isrc IS NOT NULL)
    AND s.isrc NOT IN (SELECT isrc FROM failed_isrcs WHERE isrc IS NOT NULL)
    AND s.isrc NOT IN (SELECT isrc FROM invalid_mbids WHERE isrc IS NOT NULL)
)
SELECT isrc, 'https://musicbrainz.org/ws/2/recording/?query=isrc:' || replace(url_encode(isrc), '%2F', '/') || '&fmt=json' AS url
FROM pending
