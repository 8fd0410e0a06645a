-- uses: model_movies, neighbour_table
SELECT m.movie_id, title, size::INT AS recommendations,
       CASE WHEN count(similarity) < size THEN 0 ELSE min(similarity) END AS min_similarity,
       coalesce(sum(similarity), 0) / size AS avg_similarity, coalesce(max(similarity), 0) AS max_similarity
FROM (SELECT least(count(*) - 1, 5) AS size FROM model_movies),
     model_movies m LEFT JOIN neighbour_table t ON t.movie_id = m.movie_id AND rank <= 5
WHERE size > 0 GROUP BY m.movie_id, title, size
