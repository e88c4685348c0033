-- Kept (isrc, mbid) pairs whose feature lookup is decided other than 404.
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
kept AS (SELECT mbid, max(isrc) AS isrc FROM resolved WHERE mbid IS NOT NULL GROUP BY mbid),
fl AS (
  SELECT mbid, attempt, status, any_value(body) AS body FROM feature_lookups WHERE mbid IS NOT NULL AND mbid <> '' GROUP BY ALL
),
fdec AS (SELECT mbid, min(attempt) AS attempt FROM fl WHERE status <> 429 GROUP BY mbid),
fd AS (SELECT fl.* FROM fl JOIN fdec USING (mbid, attempt))
SELECT k.isrc, k.mbid, CASE WHEN fd.status = 200 THEN 'found' ELSE 'error' END AS outcome
FROM kept k JOIN fd ON k.mbid = fd.mbid WHERE fd.status <> 404
