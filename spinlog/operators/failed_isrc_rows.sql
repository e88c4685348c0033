-- Pending ISRCs whose recording lookup failed, stamped with the run time.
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
  FROM recording_lookups
),
decided AS (SELECT isrc, min(attempt) AS attempt FROM rec WHERE status <> 429 GROUP BY isrc),
d AS (SELECT rec.* FROM rec JOIN decided USING (isrc, attempt))
SELECT d.isrc, TIMESTAMPTZ '2026-03-30 12:00:00+00' AS last_attempt
FROM d JOIN pending USING (isrc)
WHERE d.status <> 200 OR coalesce(len(d.recs), 0) = 0
