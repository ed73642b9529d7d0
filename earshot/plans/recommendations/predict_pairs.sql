SELECT folder, user_id, artist_id, score AS prediction, count(*) AS row_count
FROM base JOIN scores USING (user_id, artist_id)
WHERE folder IN ('validation', 'test')
GROUP BY ALL
