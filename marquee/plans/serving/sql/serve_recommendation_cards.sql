-- uses: serve_recommendations
SELECT r.*, c.* EXCLUDE (id)
FROM serve_recommendations r LEFT JOIN (
    SELECT id, coalesce(release_date::VARCHAR, '') AS release_date, coalesce(vote_average, 0)::DOUBLE AS vote_average,
           coalesce(array_to_string(genre_ids, ', '), '') AS genres
    FROM movies) c ON id = rec_id
