SELECT line_no, user_id, artist_id, rating, false AS is_bad FROM parsed_ratings WHERE reason IS NULL
UNION ALL
SELECT line_no, 0, 0, 0, true FROM parsed_ratings WHERE reason IS NOT NULL
