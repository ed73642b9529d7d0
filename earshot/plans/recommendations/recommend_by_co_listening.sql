WITH tally AS (
    SELECT user_name, other_artist AS artist, sum(11 - place)::BIGINT AS votes
    FROM (FROM base_users ANTI JOIN user_factors USING (user_id))
    JOIN listens USING (user_name)
    JOIN co_listened USING (artist)
    GROUP BY user_name, other_artist
)
SELECT user_name,
    row_number() OVER (PARTITION BY user_name ORDER BY votes DESC, artist)::INTEGER AS place,
    artist, votes
FROM tally ANTI JOIN listens USING (user_name, artist)
QUALIFY place <= 10
