-- uses: cleaned_words, strategy_weights
SELECT movie_id, strategy,
       coalesce(array_to_string(repeat(overview_words, overview_times) || repeat(cast_names, cast_times)
                                || repeat(all_keywords, keyword_times), ' '), '') AS tags,
       length(tags)::INT AS tags_length
FROM cleaned_words, strategy_weights
