SELECT user_name, artist, name_id(artist) AS artist_id, plays
FROM (
    SELECT user_name, artist, sum(plays)::BIGINT AS plays
    FROM (FROM base_plays UNION ALL FROM delta_plays)
    GROUP BY ALL
)
