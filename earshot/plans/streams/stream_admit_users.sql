SELECT received_at::DATE AS request_date, user_name,
    first(request_no ORDER BY received_at, request_no) AS first_request_no, count(*) - 1 AS skipped
FROM requests
GROUP BY request_date, user_name
