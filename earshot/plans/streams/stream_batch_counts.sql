SELECT batch_second, count(*) AS requests, count(DISTINCT user_name) AS users, count(reason) AS malformed,
    (sum(count(*)) OVER (ORDER BY batch_second))::BIGINT AS requests_so_far
FROM requests
GROUP BY batch_second
