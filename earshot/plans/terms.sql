-- The terms in which the statements of the queries are written.
WITH RECURSIVE
trimmed_counts AS (
    SELECT trimmed(user_name) AS user_name, trimmed(artist) AS artist, plays, folder
    FROM play_counts
    WHERE user_name IS NOT NULL AND artist IS NOT NULL AND plays IS NOT NULL
),
base_users AS (
    SELECT user_name, name_id(user_name) AS user_id FROM (SELECT DISTINCT user_name FROM trimmed_counts)
),
base_artists AS (
    SELECT artist, name_id(artist) AS artist_id FROM (SELECT DISTINCT artist FROM trimmed_counts)
),
base AS (
    SELECT * FROM trimmed_counts JOIN base_users USING (user_name) JOIN base_artists USING (artist)
),
heard AS (SELECT DISTINCT user_id, artist_id FROM base),
dictionary AS (SELECT artist_id, max(artist) AS artist FROM base_artists GROUP BY artist_id),
rated_base AS (
    SELECT *, plays * 10::DOUBLE / nullif(max(plays) OVER (PARTITION BY user_name), 0) AS rating
    FROM base
),
folder_ratings AS (
    SELECT *, plays * 10::DOUBLE / nullif(max(plays) OVER (PARTITION BY user_name, folder), 0) AS rating
    FROM base
    QUALIFY rating IS NOT NULL
),

parsed_plays AS (
    SELECT line_no, line, trimmed(f[1]) AS user_name, trimmed(f[3]) AS artist,
        CASE WHEN trimmed(f[4]) SIMILAR TO '[+-]?[0-9]+' THEN try_cast(trimmed(f[4]) AS INTEGER) END AS plays,
        CASE WHEN len([x FOR x IN f[4:] IF x <> '']) = 0 THEN 'missing_field'
            WHEN plays IS NULL THEN 'bad_plays' END AS reason
    FROM (SELECT *, string_split(line, chr(9)) AS f FROM play_lines)
),
parsed_delta AS (
    SELECT line_no, line, trimmed(f[1]) AS user_name, trimmed(f[3]) AS artist,
        CASE WHEN len([x FOR x IN f[3:] IF x <> '']) = 0 THEN 'missing_field' END AS reason
    FROM (SELECT *, string_split(line, ':##:') AS f FROM delta_lines)
),
parsed_ratings AS (
    SELECT line_no, line, f[1] AS user_name, f[3] AS artist,
        CASE WHEN f[2] SIMILAR TO '[+-]?[0-9]+' THEN try_cast(f[2] AS INTEGER)::BIGINT END AS user_id,
        CASE WHEN f[4] SIMILAR TO '[+-]?[0-9]+' THEN try_cast(f[4] AS INTEGER)::BIGINT END AS artist_id,
        CASE WHEN trimmed(f[5]) SIMILAR TO '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)'
            THEN try_cast(trimmed(f[5]) AS DOUBLE) END AS rating,
        CASE WHEN len([x FOR x IN f[5:] IF x <> '']) = 0 THEN 'missing_field'
            WHEN user_id IS NULL OR artist_id IS NULL THEN 'bad_id'
            WHEN rating IS NULL THEN 'bad_rating' END AS reason
    FROM (SELECT *, string_split(line, ':##:') AS f FROM rating_lines)
),
requests AS (
    SELECT request_no, received_at, line, trimmed(f[1]) AS user_name, trimmed(f[4]) AS artist,
        floor(epoch(received_at))::BIGINT AS batch_second,
        CASE WHEN len([x FOR x IN f[4:] IF x <> '']) = 0 THEN 'missing_field' END AS reason
    FROM (SELECT *, string_split(line, '::') AS f FROM request_lines)
),
requesters AS (
    SELECT user_name, name_id(user_name) AS user_id FROM (SELECT DISTINCT user_name FROM requests)
),
base_plays AS (SELECT user_name, artist, plays FROM trimmed_counts),
delta_plays AS (SELECT user_name, artist, 1 AS plays FROM parsed_delta WHERE reason IS NULL),
request_plays AS (SELECT user_name, artist, 1 AS plays FROM requests WHERE reason IS NULL),

-- Each artist's ten artists with most shared listeners.
listens AS (SELECT DISTINCT user_name, artist FROM base_plays),
audiences AS (
    SELECT artist, row_number() OVER (ORDER BY artist) AS name_rank, count(*) AS listeners
    FROM listens GROUP BY artist
),
ranked_listens AS (SELECT user_name, name_rank FROM listens JOIN audiences USING (artist)),
best_partners AS (
    SELECT one.name_rank, other.name_rank AS other_rank, count(*) AS shared_listeners,
        row_number() OVER (PARTITION BY one.name_rank ORDER BY count(*) DESC, other.name_rank) AS place
    FROM ranked_listens AS one JOIN ranked_listens AS other USING (user_name)
    WHERE one.name_rank <> other.name_rank
    GROUP BY one.name_rank, other.name_rank
    QUALIFY place <= 10
),
co_listened AS (
    SELECT one.artist, place::INTEGER AS place, other.artist AS other_artist, shared_listeners,
        shared_listeners / (one.listeners + other.listeners - shared_listeners) AS overlap
    FROM best_partners
    JOIN audiences AS one USING (name_rank)
    JOIN audiences AS other ON other.name_rank = other_rank
),

-- The retraining counter, followed from batch to batch.
numbered_batches AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY batch_second) AS batch_no, batch_second, count(*) AS lines
    FROM requests GROUP BY batch_second
),
batch_generations AS (
    SELECT batch_no, batch_second, lines, 0::BIGINT AS generation, lines AS counter
    FROM numbered_batches WHERE batch_no = 1
    UNION ALL
    SELECT later.batch_no, later.batch_second, later.lines,
        generation + (counter >= 5)::INTEGER, if(counter >= 5, 0, counter) + later.lines
    FROM batch_generations AS earlier
    JOIN numbered_batches AS later ON later.batch_no = earlier.batch_no + 1
),

scores AS (
    SELECT user_id, artist_id, list_dot_product(u.features::DOUBLE[], a.features::DOUBLE[]) AS score
    FROM user_factors AS u, artist_factors AS a
),
top_ten AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, artist_id)::INTEGER AS place,
        artist_id, score
    FROM scores
    QUALIFY place <= 10
),
-- The serving rule: the top ten without heard artists, and nothing if a name is missing.
served AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY place)::INTEGER AS place,
        artist_id, artist, score
    FROM top_ten ANTI JOIN heard USING (user_id, artist_id) LEFT JOIN dictionary USING (artist_id)
    QUALIFY bool_and(artist IS NOT NULL) OVER (PARTITION BY user_id)
),
artist_vectors AS (
    SELECT artist_id, features::DOUBLE[] AS vector, sqrt(list_dot_product(vector, vector)) AS norm
    FROM artist_factors WHERE norm > 0
),
store_writes AS (
    SELECT * FROM recommendation_puts UNION ALL BY NAME SELECT * FROM recommendation_cells
)
