-- uses: model_movies, similarities
SELECT n AS model_movies, n * (n - 1) // 2 AS pairs, total / nullif(pairs, 0) AS mean_similarity,
       CASE WHEN pairs > 0 THEN sqrt(greatest(squares / pairs - mean_similarity ^ 2, 0)) END AS std_similarity,
       CASE WHEN pairs > 0 THEN best END AS max_similarity
FROM (SELECT count(*) AS n FROM model_movies), (
    SELECT coalesce(sum(similarity), 0) AS total, coalesce(sum(similarity ^ 2), 0) AS squares,
           coalesce(max(similarity), 0) AS best
    FROM similarities WHERE movie_id < neighbour_id)
