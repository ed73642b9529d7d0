SELECT user_name, artist, score, generation,
    CASE WHEN put_no IS NULL THEN 'kept'
        WHEN bool_or(put_no IS NULL) OVER cell THEN 'updated'
        ELSE 'inserted' END AS action
FROM store_writes
WINDOW cell AS (PARTITION BY user_name, artist)
QUALIFY row_number() OVER (cell ORDER BY generation DESC, put_no DESC NULLS LAST) = 1
