-- uses: waiting_movies
SELECT id, title, release_date, vote_average, movie_cast, keywords, created_at, false AS is_new FROM movies
UNION ALL
SELECT id, title, release_date, vote_average, movie_cast, keywords, created_at, true FROM waiting_movies
