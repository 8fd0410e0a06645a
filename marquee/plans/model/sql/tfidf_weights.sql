-- uses: term_counts, tfidf_vocabulary
SELECT movie_id, term, term_count, raw / sqrt(sum(raw * raw) OVER (PARTITION BY movie_id)) AS weight
FROM (SELECT *, (1 + ln(term_count)) * idf AS raw FROM term_counts JOIN tfidf_vocabulary USING (term))
