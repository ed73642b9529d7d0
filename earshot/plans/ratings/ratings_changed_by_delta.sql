WITH sums AS (
    SELECT user_name, artist, old_plays, added, coalesce(old_plays, 0) + coalesce(added, 0) AS new_plays
    FROM (SELECT user_name, artist, sum(plays)::BIGINT AS old_plays FROM base_plays GROUP BY ALL)
    FULL JOIN (SELECT user_name, artist, count(*) AS added FROM delta_plays GROUP BY ALL)
        USING (user_name, artist)
)
SELECT user_name, artist, old_plays, new_plays,
    old_plays * 10::DOUBLE / nullif(max(old_plays) OVER own, 0) AS old_rating,
    new_plays * 10::DOUBLE / nullif(max(new_plays) OVER own, 0) AS new_rating
FROM sums
WINDOW own AS (PARTITION BY user_name)
QUALIFY added IS NOT NULL OR max(old_plays) OVER own IS DISTINCT FROM max(new_plays) OVER own
