-- Each movie's cleaned overview words, cast names, first ten keywords and all keywords.
-- uses: clean_overviews
WITH named AS (
    SELECT id AS movie_id, title,
           [lower(regexp_replace(x, '[^a-zA-Z0-9]', '', 'g')) FOR x IN coalesce(movie_cast, [])] AS people,
           [lower(regexp_replace(x, '[^a-zA-Z0-9]', '', 'g')) FOR x IN coalesce(keywords, [])] AS topics
    FROM movies
)
SELECT movie_id, title, overview_clean,
       [x FOR x IN [overview_clean] IF x <> ''] AS overview_words,
       [x FOR x IN people[1:5] IF x <> ''] AS cast_names,
       [x FOR x IN topics[1:10] IF x <> ''] AS first_keywords,
       [x FOR x IN topics IF x <> ''] AS all_keywords
FROM named JOIN clean_overviews USING (movie_id)
