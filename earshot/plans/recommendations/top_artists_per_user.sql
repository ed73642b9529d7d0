SELECT user_id, place, artist_id, score FROM top_ten
