SELECT line_no, user_name, name_id(user_name) AS user_id, artist, name_id(artist) AS artist_id, plays
FROM parsed_plays
WHERE reason IS NULL
