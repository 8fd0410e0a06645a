-- uses: cleaned_words
SELECT movie_id, title,
       coalesce(array_to_string(repeat(overview_words, 3) || cast_names || repeat(first_keywords, 2), ' '), '') AS tags,
       length(tags)::INT AS tags_length, tags <> '' AS has_content
FROM cleaned_words
