-- uses: model_movies, neighbour_table, similarities
WITH listed AS (SELECT * FROM neighbour_table WHERE rank <= 10), within AS (
    SELECT a.movie_id, avg(coalesce(s.similarity, 0)) AS intra_list_similarity
    FROM listed a JOIN listed b ON a.movie_id = b.movie_id AND a.rank < b.rank
    LEFT JOIN similarities s ON s.movie_id = a.neighbour_id AND s.neighbour_id = b.neighbour_id
    GROUP BY a.movie_id
)
SELECT movie_id, (SELECT count(*) FROM listed WHERE movie_id = m.movie_id)::INT AS list_size, intra_list_similarity,
       (SELECT count(*) FROM listed WHERE neighbour_id = m.movie_id) AS times_listed
FROM model_movies m LEFT JOIN within USING (movie_id)
