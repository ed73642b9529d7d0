WITH cells AS (SELECT user_name, artist, name_id(artist) AS artist_id FROM recommendation_cells),
closest AS (
    SELECT cells.user_name, cells.artist, base.artist AS because_of,
        list_dot_product(one.vector, other.vector) / (one.norm * other.norm) AS similarity
    FROM cells
    JOIN base ON base.user_name = cells.user_name AND base.artist_id <> cells.artist_id
    JOIN artist_vectors AS one ON one.artist_id = cells.artist_id
    JOIN artist_vectors AS other ON other.artist_id = base.artist_id
    QUALIFY row_number() OVER (
        PARTITION BY cells.user_name, cells.artist ORDER BY similarity DESC, because_of
    ) = 1
)
SELECT user_name, artist, because_of, similarity FROM cells LEFT JOIN closest USING (user_name, artist)
