SELECT floor(greatest(-1, least(10, prediction)))::INTEGER AS band, count(*) AS row_count,
    avg(prediction) AS mean_prediction, avg(rating) AS mean_rating,
    avg((prediction - rating) ** 2) AS mse
FROM (
    SELECT rating, list_dot_product(u.features::DOUBLE[], a.features::DOUBLE[]) AS prediction
    FROM folder_ratings
    JOIN user_factors AS u USING (user_id)
    JOIN artist_factors AS a USING (artist_id)
    WHERE folder <> 'training'
)
GROUP BY band
