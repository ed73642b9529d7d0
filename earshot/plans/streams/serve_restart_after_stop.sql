WITH cells AS (SELECT user_name, count(*) AS n FROM requesters JOIN served USING (user_id) GROUP BY ALL)
SELECT user_name, count(*) AS requests, count(*) - count(reason) AS delta_plays, count(*) - 1 AS skipped,
    coalesce(any_value(n), 0) AS cells
FROM requests LEFT JOIN cells USING (user_name)
GROUP BY user_name
