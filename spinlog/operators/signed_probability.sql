-- The signed male value of every feature row.
SELECT isrc,
  CASE WHEN gender = 'male' THEN CAST(gender_prob AS DOUBLE) WHEN gender = 'female' THEN -CAST(gender_prob AS DOUBLE) ELSE 0.0 END AS male_value
FROM acousticbrainz_data
