-- uses: listed_movies
WITH fetched AS (
    SELECT * FROM listing_pages WHERE feed = 'now_playing' AND page_no BETWEEN 1 AND 5
), stops AS (
    SELECT run_id, min(page_no) AS page_no FROM fetched
    WHERE http_status <> 200 OR coalesce(len(results), 0) = 0 GROUP BY run_id
)
SELECT page_id, slot, run_id, movie.id AS movie_id, movie.title AS title,
       try_cast(movie.release_date AS DATE) AS release_date, movie.popularity AS popularity, movie_cast, keywords
FROM listed_movies l LEFT JOIN stops s USING (run_id)
WHERE page_id IN (SELECT page_id FROM fetched)
  AND l.page_no < coalesce(s.page_no, 6)
  AND run_id NOT IN (SELECT run_id FROM fetched JOIN stops USING (run_id, page_no) WHERE http_status <> 200)
  AND regexp_full_match(movie.release_date, '\d{4}-\d{2}-\d{2}')
  AND try_cast(movie.release_date AS DATE) BETWEEN run_date - 1 AND run_date
