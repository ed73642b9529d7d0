WITH pool AS (FROM base_plays UNION ALL FROM delta_plays),
totals AS (
    SELECT 'user' AS side, user_name AS name, sum(plays)::BIGINT AS plays FROM pool GROUP BY user_name
    UNION ALL
    SELECT 'artist', artist, sum(plays)::BIGINT FROM pool GROUP BY artist
)
SELECT side, name, id, count(*) OVER (PARTITION BY side, id) AS name_count, plays
FROM (SELECT *, name_id(name) AS id FROM totals)
QUALIFY name_count > 1
