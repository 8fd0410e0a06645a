-- uses: strategy_weights, strategy_similarities
SELECT strategy, coalesce(max(vocabulary_size), 0) AS vocabulary_size, avg(terms) AS avg_terms,
       avg(similarity) AS avg_similarity, min(similarity) AS min_similarity, max(similarity) AS max_similarity
FROM strategy_weights LEFT JOIN strategy_similarities USING (strategy) GROUP BY strategy
