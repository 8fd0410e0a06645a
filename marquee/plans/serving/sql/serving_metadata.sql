-- uses: accepted_records, model_movies
SELECT movie_id, m.title, r.id IS NOT NULL AS has_record, coalesce(r.release_date::VARCHAR, '') AS release_date,
       coalesce(array_to_string(r.genre_ids, ', '), '') AS genres, coalesce(r.vote_average, 0)::DOUBLE AS vote_average,
       coalesce(vote_count, 0) AS vote_count, coalesce(popularity, 0)::DOUBLE AS popularity
FROM model_movies m LEFT JOIN accepted_records r ON id = movie_id
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY feed = 'now_playing' DESC, landed_at DESC, record_id DESC) = 1
