WITH known AS (SELECT user_id, artist_id FROM base WHERE folder <> 'test'),
wanted AS (SELECT user_id, artist_id FROM base WHERE folder = 'test' EXCEPT FROM known),
lists AS (
    SELECT user_id, artist_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, artist_id) AS place
    FROM scores ANTI JOIN known USING (user_id, artist_id)
    QUALIFY place <= 10
),
counts AS (
    SELECT user_id, count(*) AS relevant, count(place) AS hits, coalesce(sum(1 / log2(place + 1)), 0) AS gain
    FROM wanted SEMI JOIN user_factors USING (user_id) LEFT JOIN lists USING (user_id, artist_id)
    GROUP BY user_id
)
SELECT user_id, relevant, hits, hits / 10 AS precision_at_10, hits / relevant AS recall_at_10,
    gain / list_sum([1 / log2(p + 1) FOR p IN generate_series(1, least(10, relevant))]) AS ndcg_at_10
FROM counts
