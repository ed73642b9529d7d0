WITH banded AS (
    SELECT *, (2 ** floor(log2(count(*) OVER (PARTITION BY user_id))))::BIGINT AS activity_band
    FROM rated_base WHERE rating IS NOT NULL
)
SELECT activity_band, count(DISTINCT user_id) AS users, count(*) AS scored_rows,
    avg((score - rating) ** 2) AS mse, avg(score - rating) AS bias
FROM banded JOIN scores USING (user_id, artist_id)
GROUP BY activity_band
