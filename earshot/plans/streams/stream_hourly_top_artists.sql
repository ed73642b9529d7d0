WITH best AS (
    SELECT received_at::DATE AS request_date, hour(received_at)::INTEGER AS request_hour, artist,
        count(*) AS plays,
        row_number() OVER (PARTITION BY request_date, request_hour ORDER BY plays DESC, artist) AS place
    FROM requests
    WHERE reason IS NULL
    GROUP BY request_date, request_hour, artist
    QUALIFY place <= 10
)
SELECT request_date, request_hour, place::INTEGER AS place, artist, plays,
    name_id(artist) IN (SELECT artist_id FROM artist_factors) AS in_model
FROM best
