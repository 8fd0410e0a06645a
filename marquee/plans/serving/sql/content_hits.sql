-- Every movie that shares a term with each valid search request.
-- uses: tfidf_vocabulary, tfidf_weights
-- uses: term_counts as query_terms with search_texts for model_movies
WITH query_weights AS (
    SELECT movie_id AS request_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY movie_id)) AS weight
    FROM (SELECT *, (1 + ln(term_count)) * idf AS raw FROM query_terms JOIN tfidf_vocabulary USING (term))
)
SELECT request_id, movie_id, sum(q.weight * w.weight) AS similarity
FROM query_weights q JOIN tfidf_weights w USING (term) GROUP BY ALL
