-- Each movie that a valid recommendation or batch request asks about, with its list; rank 0 if that is empty.
-- uses: checked_requests, model_movies, similarities
WITH lookups AS (
    SELECT request_id, endpoint, movie_id, top_k, min_similarity, exclude_same_year
    FROM checked_requests WHERE endpoint = 'recommendations' AND reason IS NULL
    UNION
    SELECT request_id, endpoint, unnest(movie_ids), top_k, min_similarity, false
    FROM checked_requests WHERE endpoint = 'batch' AND reason IS NULL
), candidates AS (
    SELECT a.movie_id, exclude_same_year, b.movie_id AS rec_id, coalesce(s.similarity, 0) AS score,
           row_number() OVER (PARTITION BY a.movie_id, exclude_same_year ORDER BY round(score, 9) DESC, rec_id) AS rank
    FROM (SELECT DISTINCT movie_id, exclude_same_year FROM lookups) asked
    JOIN model_movies a ON a.movie_id = asked.movie_id
    JOIN model_movies b ON b.movie_id <> a.movie_id
    LEFT JOIN similarities s ON s.movie_id = a.movie_id AND s.neighbour_id = b.movie_id
    WHERE (exclude_same_year AND year(a.release_date) = year(b.release_date)) IS NOT TRUE
    QUALIFY rank <= 50
)
SELECT request_id, endpoint, l.movie_id, coalesce(rank, 0)::INT AS rank, rec_id, score AS similarity
FROM lookups l LEFT JOIN candidates c ON c.movie_id = l.movie_id AND c.exclude_same_year = l.exclude_same_year
 AND rank <= top_k AND round(score, 9) >= min_similarity
