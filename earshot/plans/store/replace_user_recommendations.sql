SELECT user_name, artist, score, generation
FROM store_writes
QUALIFY generation = max(generation) OVER (PARTITION BY user_name)
    AND row_number() OVER (PARTITION BY user_name, artist ORDER BY generation DESC, put_no DESC NULLS LAST) = 1
