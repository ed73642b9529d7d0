WITH nearest AS (
    SELECT one.artist_id, other.artist_id AS similar_id,
        list_dot_product(one.vector, other.vector) / (one.norm * other.norm) AS similarity,
        row_number() OVER (PARTITION BY one.artist_id ORDER BY similarity DESC, similar_id) AS place
    FROM artist_vectors AS one JOIN artist_vectors AS other ON one.artist_id <> other.artist_id
    QUALIFY place <= 10
)
SELECT nearest.artist_id, place::INTEGER AS place, similar_id, artist AS similar_artist, similarity
FROM nearest LEFT JOIN dictionary ON dictionary.artist_id = similar_id
