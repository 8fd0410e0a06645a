-- The likes of each user who has at least two, numbered in time.
-- uses: current_ratings
SELECT user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY rated_at, rating_id) AS place,
       count(*) OVER (PARTITION BY user_id) - 1 AS relevant
FROM current_ratings WHERE rating >= 7 QUALIFY relevant > 0
