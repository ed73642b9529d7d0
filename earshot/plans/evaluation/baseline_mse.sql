WITH training AS (FROM folder_ratings WHERE folder = 'training'),
held_out AS (
    SELECT *, (SELECT avg(rating) FROM training) AS overall FROM folder_ratings WHERE folder <> 'training'
),
guesses AS (
    SELECT 'global_mean' AS predictor, folder, rating, overall AS guess, false AS fell_back FROM held_out
    UNION ALL
    SELECT 'user_mean', folder, rating, coalesce(own, overall), own IS NULL
    FROM held_out
    LEFT JOIN (SELECT user_name, avg(rating) AS own FROM training GROUP BY ALL) USING (user_name)
    UNION ALL
    SELECT 'artist_mean', folder, rating, coalesce(own, overall), own IS NULL
    FROM held_out
    LEFT JOIN (SELECT artist, avg(rating) AS own FROM training GROUP BY ALL) USING (artist)
)
SELECT predictor, folder, count(*) AS row_count, count(*) FILTER (fell_back) AS fallback_rows,
    avg((rating - guess) ** 2) AS mse
FROM guesses
GROUP BY ALL
