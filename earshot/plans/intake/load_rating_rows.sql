SELECT line_no, user_name, user_id, artist, artist_id, rating FROM parsed_ratings WHERE reason IS NULL
UNION ALL
SELECT line_no, '', 0, '', 0, 0 FROM parsed_ratings WHERE reason IS NOT NULL
