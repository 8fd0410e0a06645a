-- uses: model_movies, search_texts, content_hits
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY round(similarity, 9) DESC, h.movie_id)::INT
           AS rank,
       h.movie_id, title, similarity
FROM content_hits h JOIN model_movies USING (movie_id) JOIN search_texts s ON s.movie_id = request_id
QUALIFY rank <= top_k
