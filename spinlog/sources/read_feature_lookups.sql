-- The audio feature log as classifier maps, each log line once.
SELECT mbid, attempt, status,
  CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN
    json_transform(body, '{"highlevel": "MAP(VARCHAR, STRUCT(value VARCHAR, probability DOUBLE))"}').highlevel
  END AS highlevel
FROM (SELECT DISTINCT mbid, attempt, status, body FROM feature_lookups)
WHERE mbid IS NOT NULL AND mbid <> ''
