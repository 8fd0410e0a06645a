SELECT user_id, movie_id, rating_id, rating, rated_at FROM ratings
WHERE movie_id IN (SELECT id FROM movies)
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating_id DESC) = 1
    AND rating BETWEEN 0.5 AND 10
