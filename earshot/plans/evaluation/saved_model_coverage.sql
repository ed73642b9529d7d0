SELECT 'user' AS side,
    count(*) FILTER (n > 0 AND features IS NOT NULL) AS in_both,
    count(*) FILTER (features IS NULL) AS base_only,
    count(*) FILTER (n IS NULL) AS model_only,
    coalesce(sum(n) FILTER (features IS NULL), 0)::BIGINT AS uncovered_rows,
    coalesce(sum(plays) FILTER (features IS NULL), 0)::BIGINT AS uncovered_plays
FROM (SELECT user_id, count(*) AS n, sum(plays) AS plays FROM base GROUP BY ALL)
FULL JOIN user_factors USING (user_id)
UNION ALL
SELECT 'artist',
    count(*) FILTER (n > 0 AND features IS NOT NULL),
    count(*) FILTER (features IS NULL),
    count(*) FILTER (n IS NULL),
    coalesce(sum(n) FILTER (features IS NULL), 0)::BIGINT,
    coalesce(sum(plays) FILTER (features IS NULL), 0)::BIGINT
FROM (SELECT artist_id, count(*) AS n, sum(plays) AS plays FROM base GROUP BY ALL)
FULL JOIN artist_factors USING (artist_id)
