-- uses: tfidf_vocabulary, tfidf_weights
-- uses: term_counts as waiting_terms with waiting_movies for movies
WITH unseen AS (
    SELECT movie_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY movie_id)) AS weight
    FROM (SELECT *, (1 + ln(term_count)) * idf AS raw FROM waiting_terms JOIN tfidf_vocabulary USING (term))
), scored AS (
    SELECT u.movie_id, w.movie_id AS neighbour_id, sum(u.weight * w.weight) AS similarity
    FROM unseen u JOIN tfidf_weights w USING (term) GROUP BY ALL
)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INT
           AS rank,
       neighbour_id, similarity
FROM scored QUALIFY rank <= 10
