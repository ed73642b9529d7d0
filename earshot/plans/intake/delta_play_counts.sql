SELECT user_name, artist, name_id(user_name) AS user_id, name_id(artist) AS artist_id, plays
FROM (SELECT user_name, artist, count(*) AS plays FROM delta_plays GROUP BY ALL)
