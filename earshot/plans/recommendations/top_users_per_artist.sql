SELECT artist_id, row_number() OVER (PARTITION BY artist_id ORDER BY score DESC, user_id)::INTEGER AS place,
    user_id, score
FROM scores ANTI JOIN heard USING (user_id, artist_id)
QUALIFY place <= 10
