-- uses: model_movies as first_movies with harvested_catalogue for movies
-- uses: neighbour_table as first_neighbours with harvested_catalogue for movies
SELECT movie_id, c.title, coalesce(c.release_date::VARCHAR, '') AS release_date,
       coalesce(c.vote_average, 0)::DOUBLE AS vote_average, coalesce(c.vote_count, 0) AS vote_count,
       coalesce(array_to_string(c.genre_ids, ', '), '') AS genres, coalesce(rec_ids, []) AS rec_ids
FROM first_movies JOIN harvested_catalogue c ON c.id = movie_id
LEFT JOIN (
    SELECT movie_id, list(neighbour_id ORDER BY rank) AS rec_ids FROM first_neighbours WHERE rank <= 5 GROUP BY movie_id
) USING (movie_id)
