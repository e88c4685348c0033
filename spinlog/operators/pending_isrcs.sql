-- ISRCs of stored songs that no ledger holds.
SELECT DISTINCT s.isrc FROM song_data s
WHERE s.isrc IS NOT NULL
  AND s.isrc NOT IN (SELECT isrc FROM acousticbrainz_data WHERE isrc IS NOT NULL)
  AND s.isrc NOT IN (SELECT isrc FROM failed_isrcs WHERE isrc IS NOT NULL)
  AND s.isrc NOT IN (SELECT isrc FROM invalid_mbids WHERE isrc IS NOT NULL)
