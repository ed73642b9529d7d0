SELECT user_name, user_id, count(artist_id) AS heard_count,
    coalesce(list(artist_id ORDER BY artist_id) FILTER (artist_id IS NOT NULL), []) AS artist_ids
FROM requesters LEFT JOIN heard USING (user_id)
GROUP BY user_name, user_id
