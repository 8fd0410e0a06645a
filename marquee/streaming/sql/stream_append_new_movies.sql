-- uses: append_new_movies
SELECT * EXCLUDE (is_new) FROM append_new_movies WHERE is_new
