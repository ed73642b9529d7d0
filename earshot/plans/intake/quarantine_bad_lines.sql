SELECT * FROM (
    SELECT 'play_lines' AS source_table, line_no, reason, line FROM parsed_plays
    UNION ALL SELECT 'request_lines', request_no, reason, line FROM requests
    UNION ALL SELECT 'delta_lines', line_no, reason, line FROM parsed_delta
    UNION ALL SELECT 'rating_lines', line_no, reason, line FROM parsed_ratings
)
WHERE reason IS NOT NULL
