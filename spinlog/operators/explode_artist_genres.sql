-- One row per artist and genre of each artist's newest list.
WITH apages AS (
  SELECT fetched_at, body FROM artist_pages WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
entries AS (
  SELECT fetched_at, json_extract_string(a, '$.id') AS artist_id,
    list_filter(coalesce(CAST(json_extract(a, '$.genres') AS VARCHAR[]), []), lambda g: g IS NOT NULL) AS genres
  FROM apages, unnest(CAST(json_extract(body, '$.artists') AS JSON[])) AS t(a)
  WHERE json_type(a) = 'OBJECT' AND json_extract_string(a, '$.id') IS NOT NULL
),
latest AS (
  SELECT artist_id, list_distinct_keep_first AS genres FROM (
    SELECT artist_id, genres AS list_distinct_keep_first,
      row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at DESC, genres) AS rn
    FROM entries
  ) WHERE rn = 1
)
SELECT DISTINCT artist_id, unnest(genres) AS genre FROM latest
