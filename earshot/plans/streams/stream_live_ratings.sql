WITH sums AS (
    SELECT user_name, artist, sum(plays)::BIGINT AS plays
    FROM (FROM base_plays UNION ALL FROM request_plays) SEMI JOIN request_plays USING (user_name)
    GROUP BY ALL
)
SELECT *, plays * 10::DOUBLE / nullif(max(plays) OVER (PARTITION BY user_name), 0) AS rating FROM sums
