-- uses: checked_requests, model_movies
SELECT request_id, movie_id, coalesce(status, 'not_found') AS status, title, release_date, vote_average, genres
FROM checked_requests LEFT JOIN (
    SELECT movie_id, 'ok' AS status, title, coalesce(release_date::VARCHAR, '') AS release_date,
           coalesce(vote_average, 0)::DOUBLE AS vote_average, coalesce(array_to_string(genre_ids, ', '), '') AS genres
    FROM model_movies) USING (movie_id)
WHERE endpoint = 'movie' AND reason IS NULL
