-- Gender probabilities rounded to two decimals, half away from zero, from their shortest text.
SELECT isrc,
  CAST(round(CAST(CAST(gender_prob AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS rounded,
  CAST(round(CAST(CAST(CASE WHEN gender = 'female' THEN -gender_prob ELSE gender_prob END AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS signed_rounded
FROM acousticbrainz_data WHERE gender_prob IS NOT NULL
