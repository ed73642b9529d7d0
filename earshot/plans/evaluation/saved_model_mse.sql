WITH errors AS (
    SELECT folder, (rating - score) ** 2 AS squared,
        if(score IS NULL, 0, count(*) OVER (PARTITION BY folder, user_id, artist_id)) AS weight
    FROM folder_ratings LEFT JOIN scores USING (user_id, artist_id)
)
SELECT folder, count(squared) AS scored_rows, count(*) - count(squared) AS dropped_rows,
    sum(weight)::BIGINT AS matched_rows, avg(squared) AS row_mse,
    sum(weight * squared) / sum(weight) AS pair_mse
FROM errors
GROUP BY folder
