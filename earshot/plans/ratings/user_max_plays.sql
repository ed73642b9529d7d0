SELECT user_name, max(plays) AS max_plays, count(*) AS row_count
FROM base_plays
GROUP BY user_name
