-- uses: cleaned_words, preprocess_catalogue
SELECT count(*) AS total_movies,
       count(*) FILTER (overview_clean <> '') AS with_overview,
       count(*) FILTER (len(cast_names) > 0) AS with_cast,
       count(*) FILTER (len(first_keywords) > 0) AS with_keywords,
       count(*) FILTER (has_content) AS with_tags,
       100 * with_overview / nullif(total_movies, 0) AS overview_pct,
       100 * with_cast / nullif(total_movies, 0) AS cast_pct,
       100 * with_keywords / nullif(total_movies, 0) AS keywords_pct,
       100 * with_tags / nullif(total_movies, 0) AS tags_pct,
       total_movies - with_tags AS empty_tags,
       avg(tags_length) AS avg_tags_length, min(tags_length) AS min_tags_length, max(tags_length) AS max_tags_length,
       coalesce(list(tags[1:300] || '...' ORDER BY movie_id)[1:3], []) AS previews
FROM cleaned_words JOIN preprocess_catalogue USING (movie_id)
