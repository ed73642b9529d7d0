SELECT *, bad_lines = 0 AS accepted, if(bad_lines = 0, total_lines, 0) AS loaded_lines
FROM (
    SELECT 'play_lines' AS source_table, count(*) AS total_lines, count(reason) AS bad_lines,
        min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line_no
    FROM parsed_plays
    UNION ALL
    SELECT 'delta_lines', count(*), count(reason), min(line_no) FILTER (reason IS NOT NULL)
    FROM parsed_delta
)
