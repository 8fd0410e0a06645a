-- uses: cleaned_words
SELECT movie_id, length(overview_clean)::INT AS overview_length, len(cast_names)::INT AS cast_count,
       len(all_keywords)::INT AS keyword_count,
       overview_length > 0 AS has_overview, cast_count > 0 AS has_cast, keyword_count > 0 AS has_keywords,
       has_overview::INT + has_cast::INT + has_keywords::INT AS completeness
FROM cleaned_words
