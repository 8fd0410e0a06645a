-- uses: current_ratings, model_movies, similarities
WITH likes AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY user_id) AS liked
    FROM current_ratings SEMI JOIN model_movies USING (movie_id) WHERE rating >= 7
), scored AS (
    SELECT user_id, neighbour_id, sum(similarity) / liked AS score
    FROM likes JOIN similarities USING (movie_id)
    WHERE neighbour_id NOT IN (SELECT movie_id FROM current_ratings) GROUP BY user_id, neighbour_id, liked
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, neighbour_id)::INT AS rank,
       neighbour_id AS movie_id, score
FROM scored QUALIFY rank <= 10
