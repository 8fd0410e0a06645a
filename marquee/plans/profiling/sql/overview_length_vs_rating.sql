SELECT id AS movie_id, length(overview)::INT AS overview_chars, vote_average::DOUBLE AS vote_average
FROM movies WHERE overview IS NOT NULL AND vote_average IS NOT NULL
