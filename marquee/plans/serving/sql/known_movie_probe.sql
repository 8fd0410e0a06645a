SELECT movie_id, count(DISTINCT request_id) AS requests, movie_id IN (SELECT id FROM movies) AS in_catalogue
FROM (SELECT request_id, movie_id FROM api_requests UNION ALL SELECT request_id, unnest(movie_ids) FROM api_requests)
WHERE movie_id IS NOT NULL GROUP BY movie_id
