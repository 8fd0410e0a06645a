-- uses: model_movies, tfidf_vocabulary, tfidf_weights, validate_model
SELECT total_movies, n AS model_movies, 100 * n / nullif(total_movies, 0) AS tag_coverage_pct, vocabulary_size,
       nonzero_weights, 100 * (1 - nonzero_weights / nullif(n * vocabulary_size, 0)) AS sparsity_pct, tested.*
FROM (SELECT count(*) AS total_movies FROM movies), (SELECT count(*) AS n FROM model_movies),
     (SELECT count(*) AS vocabulary_size FROM tfidf_vocabulary),
     (SELECT count(*) AS nonzero_weights FROM tfidf_weights),
     (SELECT count(*) AS movies_tested, avg(recommendations) AS avg_recommendations,
         avg(avg_similarity) AS avg_similarity
      FROM validate_model) AS tested
