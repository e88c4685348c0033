-- The ISRC search log with each response's recording IDs.
SELECT DISTINCT isrc, attempt, status,
  CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_extract(body, '$.recordings') IS NOT NULL
       THEN list_transform(CAST(json_extract(body, '$.recordings') AS JSON[]), lambda r: json_extract_string(r, '$.id')) END AS recording_ids
FROM recording_lookups
