-- The catalogue with the dates and ratings of the raw files.
-- uses: serving_metadata
SELECT m.* REPLACE (try_cast(s.release_date AS DATE) AS release_date, s.vote_average AS vote_average)
FROM movies m LEFT JOIN serving_metadata s ON movie_id = id
