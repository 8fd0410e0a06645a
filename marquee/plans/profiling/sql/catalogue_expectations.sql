WITH failing AS (
    SELECT count(*) AS checked, unnest(map_entries(MAP {
        'title_not_blank': list(id) FILTER (regexp_full_match(coalesce(title, ''), '[\t-\r\x{85}\pZ]*')),
        'overview_not_blank': list(id) FILTER (regexp_full_match(coalesce(overview, ''), '[\t-\r\x{85}\pZ]*')),
        'release_date_present': list(id) FILTER (release_date IS NULL),
        'language_fits': list(id) FILTER (length(original_language) > 10),
        'vote_average_in_range': list(id) FILTER (vote_average < 0 OR vote_average > 10),
        'vote_count_not_negative': list(id) FILTER (vote_count < 0),
        'cast_present': list(id) FILTER (coalesce(list_count(movie_cast), 0) = 0),
        'keywords_present': list(id) FILTER (coalesce(list_count(keywords), 0) = 0)})) AS entry
    FROM movies
)
SELECT entry.key AS expectation, checked, coalesce(len(entry.value), 0) AS failed, failed = 0 AS passed,
       list_min(entry.value) AS first_failed_id
FROM failing
