SELECT side, id, features::DOUBLE[] AS features, 10 AS model_rank
FROM (
    SELECT 'user' AS side, user_id AS id, features FROM user_factors
    UNION ALL
    SELECT 'artist', artist_id, features FROM artist_factors
)
WHERE id BETWEEN -2147483648 AND 2147483647
