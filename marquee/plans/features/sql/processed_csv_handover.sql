-- uses: preprocess_catalogue
SELECT movie_id, title, tags, tags_length FROM preprocess_catalogue WHERE has_content
