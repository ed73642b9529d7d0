SELECT artist_id, max(artist) AS artist, count(DISTINCT artist) AS name_count
FROM base
GROUP BY artist_id
