-- The seven stored feature columns of every found feature document.
WITH fl AS (
  SELECT mbid, attempt, status, any_value(body) AS body FROM feature_lookups WHERE mbid IS NOT NULL AND mbid <> '' GROUP BY ALL
),
fdec AS (SELECT mbid, min(attempt) AS attempt FROM fl WHERE status <> 429 GROUP BY mbid),
fd AS (SELECT fl.*, json_valid(fl.body) AND json_type(fl.body) = 'OBJECT' AS ok FROM fl JOIN fdec USING (mbid, attempt) WHERE fl.status = 200)
SELECT mbid,
  CASE WHEN ok THEN json_extract_string(body, '$.highlevel.danceability.value') END AS danceability,
  CASE WHEN ok THEN json_extract_string(body, '$.highlevel.voice_instrumental.value') END AS instrumentality,
  CASE WHEN ok THEN CAST(json_extract_string(body, '$.highlevel.voice_instrumental.probability') AS FLOAT) END AS instrumentality_prob,
  CASE WHEN ok THEN json_extract_string(body, '$.highlevel.gender.value') END AS gender,
  CASE WHEN ok THEN CAST(json_extract_string(body, '$.highlevel.gender.probability') AS FLOAT) END AS gender_prob,
  CASE WHEN ok THEN json_extract_string(body, '$.highlevel.timbre.value') END AS timbre,
  CASE WHEN ok THEN json_extract_string(body, '$.highlevel.tonal_atonal.value') END AS tonality
FROM fd
