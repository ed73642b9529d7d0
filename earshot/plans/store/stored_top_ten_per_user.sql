SELECT user_name, list(artist ORDER BY score DESC, artist)[1:10] AS artists, max(score) AS best_score,
    count(*) AS cell_count, max(generation) AS newest_generation
FROM recommendation_cells
GROUP BY user_name
