SELECT user_name, user_id, artist, artist_id, plays,
    coalesce(rating, if(plays = 0, 'NaN'::DOUBLE, '-Infinity'::DOUBLE)) AS rating
FROM rated_base
