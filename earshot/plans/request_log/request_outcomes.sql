WITH logged AS (FROM requests JOIN batch_generations USING (batch_second) JOIN requesters USING (user_name))
SELECT request_no, user_name, generation,
    CASE WHEN row_number() OVER (PARTITION BY generation, user_name ORDER BY received_at, request_no) > 1
            THEN 'already_served'
        WHEN user_id IN (SELECT user_id FROM rated_base WHERE rating IS NOT NULL)
            OR generation > min(generation) FILTER (reason IS NULL) OVER (PARTITION BY user_id)
            THEN 'recommended'
        ELSE 'no_recommendations' END AS outcome
FROM logged
