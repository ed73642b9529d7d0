WITH fresh AS (
    SELECT user_name, artist, score,
        (SELECT coalesce(max(generation) + 1, 0) FROM recommendation_cells) AS generation
    FROM base_users JOIN served USING (user_id)
)
FROM fresh
UNION ALL BY NAME
FROM recommendation_cells ANTI JOIN fresh USING (user_name, artist)
