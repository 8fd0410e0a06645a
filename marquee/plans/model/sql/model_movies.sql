-- The catalogue rows that have tags.
-- uses: preprocess_catalogue
SELECT movie_id, m.title, tags, release_date, vote_average, genre_ids, created_at
FROM preprocess_catalogue JOIN movies m ON id = movie_id WHERE has_content
