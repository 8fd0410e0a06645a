-- The catalogue's model columns after the loadable recent releases are added.
-- uses: listed_movies, harvest_recent_releases
SELECT id, title, overview, movie_cast, keywords, release_date, vote_average, genre_ids, created_at, false AS is_new
FROM movies
UNION ALL BY NAME
SELECT movie.id AS id, movie.title AS title, movie.overview AS overview, movie_cast, keywords, true AS is_new
FROM listed_movies SEMI JOIN harvest_recent_releases USING (page_id, slot)
WHERE movie.id NOT IN (SELECT id FROM movies) AND movie.title IS NOT NULL
  AND (length(movie.original_language) > 10 OR abs(movie.popularity) >= 1e14 OR abs(movie.vote_average) >= 1e14)
      IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY movie.id ORDER BY run_date, page_id DESC, slot DESC) = 1
