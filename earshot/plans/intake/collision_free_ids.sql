WITH mentions AS (
    SELECT 'user' AS side, user_name AS name, false AS in_delta FROM base_plays
    UNION ALL SELECT 'artist', artist, false FROM base_plays
    UNION ALL SELECT 'user', user_name, true FROM delta_plays
    UNION ALL SELECT 'artist', artist, true FROM delta_plays
)
SELECT side, name, row_number() OVER (PARTITION BY side ORDER BY is_new, name) - 1 AS dense_id,
    name_id(name) AS hash_id, is_new
FROM (SELECT side, name, bool_and(in_delta) AS is_new FROM mentions GROUP BY ALL)
