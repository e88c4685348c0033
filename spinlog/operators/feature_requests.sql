-- Feature lookup URLs for resolved recordings of pending ISRCs that still lack an answer.
WITH pending AS (
  SELECT DISTINCT s.isrc FROM song_data s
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
kept AS (SELECT mbid, max(isrc) AS isrc FROM resolved WHERE mbid IS NOT NULL GROUP BY mbid)
SELECT mbid, isrc, 'https://acousticbrainz.org/api/v1/' || replace(url_encode(mbid), '%2F', '/') || '/high-level' AS url
FROM kept
WHERE mbid NOT IN (SELECT mbid FROM acousticbrainz_data WHERE mbid IS NOT NULL)
  AND mbid NOT IN (SELECT mbid FROM invalid_mbids WHERE mbid IS NOT NULL)
  AND mbid NOT IN (SELECT mbid FROM feature_lookups WHERE status <> 429 AND mbid IS NOT NULL AND mbid <> '')
