-- uses: cleaned_words
WITH common AS (
    SELECT coalesce(list(keyword), []) AS words FROM (
        SELECT keyword FROM (SELECT movie_id, unnest(all_keywords) AS keyword FROM cleaned_words)
        GROUP BY keyword HAVING count(DISTINCT movie_id) > 40)
)
SELECT movie_id, least(length(overview_clean), 500)::INT AS capped_length,
       [x FOR x IN all_keywords IF list_contains(words, x)] AS common_keywords,
       len([x FOR x IN all_keywords IF NOT list_contains(words, x)])::INT AS dropped
FROM cleaned_words, common
