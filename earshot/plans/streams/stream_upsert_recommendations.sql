SELECT user_name, artist, score, generation, put_no
FROM recommendation_puts
QUALIFY row_number() OVER (PARTITION BY user_name, artist ORDER BY generation DESC, put_no DESC) = 1
