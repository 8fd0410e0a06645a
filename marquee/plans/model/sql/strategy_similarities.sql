-- Per tag strategy and movie: the strategy's vocabulary size, the movie's terms and its similarity to the probe.
-- uses: tag_strategies
WITH tokens AS (
    SELECT strategy, movie_id, token, lead(token) OVER (PARTITION BY strategy, movie_id ORDER BY place) AS follower
    FROM (SELECT strategy, movie_id, unnest(words) AS token, generate_subscripts(words, 1) AS place
          FROM (SELECT *, regexp_extract_all(lower(tags), '[\pL\pN_]{2,}') AS words FROM tag_strategies))
    WHERE token NOT IN (SELECT word FROM lexicon WHERE vector_stop)
), counts AS (
    SELECT strategy, movie_id, term, count(*) AS term_count
    FROM (SELECT strategy, movie_id, unnest([token, token || ' ' || follower]) AS term FROM tokens)
    WHERE term IS NOT NULL GROUP BY ALL
), catalogue AS (
    SELECT count(*) AS n, min(id) AS probe FROM movies
), vocabulary AS (
    SELECT strategy, term, ln((1 + n) / (1 + count(*))) + 1 AS idf
    FROM counts, catalogue GROUP BY strategy, term, n HAVING count(*) BETWEEN 2 AND 0.8 * n
    QUALIFY row_number() OVER (PARTITION BY strategy ORDER BY sum(term_count) DESC, term) <= 5000
), weights AS (
    SELECT strategy, movie_id, term,
           term_count * idf / sqrt(sum((term_count * idf) ^ 2) OVER (PARTITION BY strategy, movie_id)) AS weight
    FROM counts JOIN vocabulary USING (strategy, term)
), scored AS (
    SELECT strategy, w.movie_id, count(*) AS terms, sum(w.weight * p.weight) AS similarity
    FROM weights w LEFT JOIN (SELECT * FROM weights, catalogue WHERE movie_id = probe) p USING (strategy, term)
    GROUP BY ALL
)
SELECT strategy, movie_id, coalesce(size, 0) AS vocabulary_size, coalesce(terms, 0) AS terms,
       CASE WHEN movie_id <> (SELECT probe FROM catalogue) THEN coalesce(similarity, 0) END AS similarity
FROM tag_strategies LEFT JOIN scored USING (strategy, movie_id)
LEFT JOIN (SELECT strategy, count(*) AS size FROM vocabulary GROUP BY strategy) USING (strategy)
