-- uses: strategy_similarities
SELECT strategy, row_number() OVER (PARTITION BY strategy ORDER BY round(similarity, 9) DESC, movie_id)::INT AS rank,
       movie_id, title, similarity
FROM strategy_similarities JOIN movies ON id = movie_id WHERE similarity IS NOT NULL QUALIFY rank <= 10
