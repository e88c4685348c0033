-- Each MBID's feature lookup outcome.
WITH f AS (SELECT DISTINCT mbid, attempt, status FROM feature_lookups WHERE mbid IS NOT NULL AND mbid <> ''),
decided AS (SELECT mbid, min(attempt) AS attempt FROM f WHERE status <> 429 GROUP BY mbid),
d AS (SELECT f.* FROM f JOIN decided USING (mbid, attempt))
SELECT k.mbid,
  CASE WHEN d.status IS NULL THEN 'pending' WHEN d.status = 200 THEN 'found' WHEN d.status = 404 THEN 'invalid' ELSE 'error' END AS outcome,
  d.attempt, d.status
FROM (SELECT DISTINCT mbid FROM f) k LEFT JOIN d USING (mbid)
