-- uses: similarities
SELECT movie_id AS movie_a, neighbour_id AS movie_b, similarity
FROM similarities WHERE movie_id < neighbour_id AND round(similarity, 9) >= 0.3
