WITH chart AS (SELECT artist, count(DISTINCT user_name) AS listeners FROM base_plays GROUP BY artist),
strangers AS (SELECT user_name FROM requesters ANTI JOIN user_factors USING (user_id))
SELECT user_name,
    row_number() OVER (PARTITION BY user_name ORDER BY listeners DESC, artist)::INTEGER AS place,
    artist, listeners
FROM (FROM strangers, chart) ANTI JOIN base_plays USING (user_name, artist)
QUALIFY place <= 10
