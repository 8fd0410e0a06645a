-- uses: current_ratings
WITH likes AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS likers FROM current_ratings WHERE rating >= 7
), pairs AS (
    SELECT a.movie_id, b.movie_id AS neighbour_id, count(*) AS shared_users,
           count(*) / sqrt(any_value(a.likers * b.likers)) AS similarity
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id HAVING shared_users >= 2
)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INT
           AS rank,
       neighbour_id, shared_users, similarity
FROM pairs QUALIFY rank <= 50
