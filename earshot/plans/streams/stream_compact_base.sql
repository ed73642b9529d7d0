SELECT user_name, artist, sum(plays)::BIGINT AS plays
FROM (FROM base_plays UNION ALL FROM request_plays)
GROUP BY ALL
