-- The deciding response of every lookup key, with the attempts tried up to it.
WITH logs AS (
  SELECT DISTINCT 'isrc' AS kind, isrc AS key, attempt, status FROM recording_lookups
  UNION ALL
  SELECT DISTINCT 'mbid' AS kind, mbid AS key, attempt, status FROM feature_lookups WHERE mbid IS NOT NULL AND mbid <> ''
),
decided AS (SELECT kind, key, min(attempt) AS attempt FROM logs WHERE status <> 429 GROUP BY kind, key)
SELECT d.kind, d.key, d.attempt, l.status,
  (SELECT count(DISTINCT x.attempt) FROM logs x WHERE x.kind = d.kind AND x.key = d.key AND x.attempt <= d.attempt) AS tries
FROM decided d JOIN logs l ON l.kind = d.kind AND l.key = d.key AND l.attempt = d.attempt
