-- Audio features of written-off recordings whose last answer holds some.
WITH isrc_answer AS (
  SELECT isrc, status, body FROM recording_lookups WHERE status <> 429
  QUALIFY row_number() OVER (PARTITION BY isrc ORDER BY attempt DESC) = 1
),
mbid_answer AS (
  SELECT mbid, json_extract(body, '$.highlevel') AS h FROM feature_lookups WHERE status <> 429 AND mbid <> ''
  QUALIFY row_number() OVER (PARTITION BY mbid ORDER BY attempt DESC) = 1 AND status = 200 AND json_valid(body)
),
features AS (
  SELECT mbid,
    json_extract_string(h, '$.danceability.value') AS danceability,
    json_extract_string(h, '$.voice_instrumental.value') AS instrumentality,
    CAST(json_extract_string(h, '$.voice_instrumental.probability') AS FLOAT) AS instrumentality_prob,
    json_extract_string(h, '$.gender.value') AS gender,
    CAST(json_extract_string(h, '$.gender.probability') AS FLOAT) AS gender_prob,
    json_extract_string(h, '$.timbre.value') AS timbre,
    json_extract_string(h, '$.tonal_atonal.value') AS tonality
  FROM mbid_answer
),
stored AS (
  SELECT isrc, mbid, coalesce(danceability, instrumentality, CAST(instrumentality_prob AS VARCHAR), gender,
    CAST(gender_prob AS VARCHAR), timbre, tonality) IS NULL AS hollow
  FROM acousticbrainz_data
),
pairs AS (
  SELECT isrc, json_extract_string(body, '$.recordings[0].id') AS mbid
  FROM failed_isrcs JOIN isrc_answer USING (isrc) WHERE status = 200 AND json_valid(body)
  UNION SELECT isrc, mbid FROM invalid_mbids
  UNION SELECT isrc, mbid FROM stored WHERE hollow
),
found AS (
  SELECT isrc, f.* FROM pairs p JOIN features f USING (mbid)
  WHERE coalesce(danceability, instrumentality, CAST(instrumentality_prob AS VARCHAR), gender, CAST(gender_prob AS VARCHAR), timbre, tonality) IS NOT NULL
    AND NOT EXISTS (
      SELECT 1 FROM stored s WHERE (s.isrc = p.isrc OR s.mbid = p.mbid) AND NOT (s.hollow AND s.isrc = p.isrc AND s.mbid = p.mbid)
    )
),
by_isrc AS (SELECT * FROM found QUALIFY row_number() OVER (PARTITION BY isrc ORDER BY mbid) = 1)
SELECT * FROM by_isrc QUALIFY row_number() OVER (PARTITION BY mbid ORDER BY isrc DESC) = 1
