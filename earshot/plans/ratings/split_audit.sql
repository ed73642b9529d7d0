WITH training AS (SELECT DISTINCT user_id, artist_id, true AS seen FROM base WHERE folder = 'training')
SELECT folder, count(*) AS row_count, count(*) / (SELECT count(*) FROM base) AS share,
    count(DISTINCT user_id) AS users, count(DISTINCT artist_id) AS artists,
    count(*) FILTER (user_id NOT IN (SELECT user_id FROM training)) AS cold_user_rows,
    count(*) FILTER (artist_id NOT IN (SELECT artist_id FROM training)) AS cold_artist_rows,
    count(seen) AS seen_pair_rows
FROM base LEFT JOIN training USING (user_id, artist_id)
GROUP BY folder
