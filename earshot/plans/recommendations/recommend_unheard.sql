SELECT user_name, place, artist_id, artist, score FROM base_users JOIN served USING (user_id)
