SELECT user_name, count(*) AS requests, count(*) - count(DISTINCT line) AS resent,
    count(*) FILTER (reason IS NULL) - count(DISTINCT line) FILTER (reason IS NULL) AS resent_plays
FROM requests
GROUP BY user_name
HAVING resent > 0
