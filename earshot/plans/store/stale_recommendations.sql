WITH cells AS (
    SELECT user_name, artist, name_id(user_name) AS user_id, name_id(artist) AS artist_id
    FROM recommendation_cells
)
SELECT user_name, artist,
    CASE WHEN (user_id, artist_id) IN (SELECT (user_id, artist_id) FROM heard) THEN 'heard'
        WHEN user_id NOT IN (SELECT user_id FROM user_factors) THEN 'unknown_user'
        WHEN artist_id NOT IN (SELECT artist_id FROM artist_factors) THEN 'unknown_artist'
        WHEN (user_id, artist_id) NOT IN (SELECT (user_id, artist_id) FROM top_ten) THEN 'out_of_top_ten'
        ELSE 'current' END AS status,
    score AS current_score
FROM cells LEFT JOIN scores USING (user_id, artist_id)
