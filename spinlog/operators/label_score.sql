-- Danceability and brightness values of every feature row.
SELECT isrc,
  CASE WHEN danceability = 'danceable' THEN 1.0 WHEN danceability = 'not_danceable' THEN 0.0 ELSE 0.5 END::DOUBLE AS danceability_value,
  CASE WHEN timbre = 'bright' THEN 1.0 WHEN timbre = 'dark' THEN 0.0 ELSE 0.5 END::DOUBLE AS brightness_value
FROM acousticbrainz_data
