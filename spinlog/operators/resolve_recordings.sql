-- Each ISRC's recording lookup outcome.
WITH rec AS (
  SELECT DISTINCT isrc, attempt, status,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN CAST(json_extract(body, '$.recordings') AS JSON[]) END AS recs
  FROM recording_lookups
),
decided AS (SELECT isrc, min(attempt) AS attempt FROM rec WHERE status <> 429 GROUP BY isrc),
d AS (SELECT rec.* FROM rec JOIN decided USING (isrc, attempt))
SELECT k.isrc,
  CASE WHEN d.status IS NULL THEN 'pending'
       WHEN d.status = 200 AND len(d.recs) > 0 THEN 'resolved'
       WHEN d.status = 200 THEN 'no_recording'
       ELSE 'error' END AS outcome,
  CASE WHEN d.status = 200 AND len(d.recs) > 0 THEN json_extract_string(d.recs[1], '$.id') END AS mbid,
  d.attempt
FROM (SELECT DISTINCT isrc FROM recording_lookups) k LEFT JOIN d USING (isrc)
