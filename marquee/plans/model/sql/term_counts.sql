-- How often each word and word pair stands in each model movie's tags.
-- uses: model_movies
WITH tokens AS (
    SELECT movie_id, token, lead(token) OVER (PARTITION BY movie_id ORDER BY place) AS follower
    FROM (SELECT movie_id, unnest(words) AS token, generate_subscripts(words, 1) AS place
          FROM (SELECT movie_id, regexp_extract_all(lower(tags), '[\pL\pN_]{2,}') AS words FROM model_movies))
    WHERE token NOT IN (SELECT word FROM lexicon WHERE vector_stop)
)
SELECT movie_id, term, count(*)::INT AS term_count
FROM (SELECT movie_id, unnest([token, token || ' ' || follower]) AS term FROM tokens)
WHERE term IS NOT NULL GROUP BY ALL
