SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, artist_id)::INTEGER AS place,
    artist_id, artist, score
FROM scores JOIN dictionary USING (artist_id) ANTI JOIN heard USING (user_id, artist_id)
QUALIFY place <= 10
