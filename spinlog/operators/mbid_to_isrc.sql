-- One ISRC per resolved recording: the greatest.
WITH rec AS (
  SELECT DISTINCT isrc, attempt, status,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN CAST(json_extract(body, '$.recordings') AS JSON[]) END AS recs
  FROM recording_lookups
),
decided AS (SELECT isrc, min(attempt) AS attempt FROM rec WHERE status <> 429 GROUP BY isrc),
r AS (
  SELECT rec.isrc, json_extract_string(rec.recs[1], '$.id') AS mbid
  FROM rec JOIN decided USING (isrc, attempt)
  WHERE rec.status = 200 AND len(rec.recs) > 0
)
SELECT mbid, max(isrc) AS isrc, count(*) AS n_isrcs FROM r WHERE mbid IS NOT NULL GROUP BY mbid
