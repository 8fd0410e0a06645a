-- uses: similarities
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INT
           AS rank,
       neighbour_id, similarity
FROM similarities QUALIFY rank <= 50
