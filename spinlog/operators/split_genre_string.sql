-- Genre text split at each comma and the whitespace after it.
SELECT artist_id, CAST(u.pos - 1 AS INTEGER) AS pos, u.genre
FROM artist_data, unnest(string_split_regex(artist_genre, ',\s*')) WITH ORDINALITY AS u(genre, pos)
WHERE artist_genre <> ''
