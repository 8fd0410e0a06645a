-- uses: model_movies, term_counts
SELECT term, count(*) AS doc_count, sum(term_count)::BIGINT AS total_count, ln((1 + n) / (1 + doc_count)) + 1 AS idf
FROM term_counts, (SELECT count(*) AS n FROM model_movies)
GROUP BY term, n HAVING doc_count BETWEEN 2 AND 0.8 * n
ORDER BY total_count DESC, term LIMIT 10000
