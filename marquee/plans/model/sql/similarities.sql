-- The cosine of every ordered pair of different movies that share a term.
-- uses: tfidf_weights
SELECT a.movie_id, b.movie_id AS neighbour_id, sum(a.weight * b.weight) AS similarity
FROM tfidf_weights a JOIN tfidf_weights b ON a.term = b.term AND a.movie_id <> b.movie_id
GROUP BY ALL
