SELECT generation, count(*) AS cells, count(DISTINCT user_name) AS users, count(n) AS played_cells,
    coalesce(sum(n), 0)::BIGINT AS plays, count(n) / count(*) AS uptake
FROM recommendation_cells
LEFT JOIN (SELECT user_name, artist, count(*) AS n FROM request_plays GROUP BY ALL) USING (user_name, artist)
GROUP BY generation
