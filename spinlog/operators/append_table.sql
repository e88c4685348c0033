-- artist_data after appending the artists that only genres names.
SELECT artist_id, artist_name, artist_genre FROM artist_data
UNION ALL
SELECT DISTINCT g.artist_id, NULL, NULL FROM genres g
WHERE g.artist_id NOT IN (SELECT artist_id FROM artist_data WHERE artist_id IS NOT NULL)
