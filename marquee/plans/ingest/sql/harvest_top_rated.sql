-- uses: listed_movies
SELECT page_id, slot, run_id, movie.id AS movie_id, movie.title AS title, movie.release_date AS release_date,
       movie.vote_average AS vote_average, movie_cast, keywords
FROM listed_movies l
WHERE feed = 'top_rated' AND NOT EXISTS (
    SELECT 1 FROM listing_pages p
    WHERE p.feed = l.feed AND p.run_id = l.run_id AND p.page_no <= l.page_no
      AND (p.http_status <> 200 OR coalesce(len(p.results), 0) = 0))
