WITH shown AS (FROM top_ten ANTI JOIN heard USING (user_id, artist_id)),
counts AS (
    SELECT artist_id,
        (SELECT count(*) FROM top_ten WHERE top_ten.artist_id = a.artist_id) AS top_ten_users,
        (SELECT count(*) FROM shown WHERE shown.artist_id = a.artist_id) AS shown_users,
        (SELECT count(*) FROM heard WHERE heard.artist_id = a.artist_id) AS listeners
    FROM artist_factors AS a
)
SELECT *, shown_users / nullif(sum(shown_users) OVER (), 0) AS shown_share FROM counts
