-- The model movies from best to worst rated.
-- uses: model_movies
SELECT row_number() OVER (ORDER BY coalesce(m.vote_average, 0) DESC, movie_id)::INT AS rank, movie_id, title,
       coalesce(m.vote_average, 0)::DOUBLE AS vote_average
FROM model_movies m
