SELECT request_no,
    concat_ws(':##:', user_name, name_id(user_name), artist, name_id(artist), 1) AS delta_line
FROM requests
WHERE reason IS NULL
