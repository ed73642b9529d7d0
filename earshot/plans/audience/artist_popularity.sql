SELECT artist, count(DISTINCT user_name) AS listeners, sum(plays)::BIGINT AS total_plays,
    avg(rating) AS mean_rating,
    row_number() OVER (ORDER BY listeners DESC, total_plays DESC, artist) AS place
FROM rated_base
GROUP BY artist
