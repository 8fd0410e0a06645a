-- uses: neighbour_table
SELECT genre_id, count(DISTINCT id) AS catalogue_movies, count(neighbour_id) AS recommendations,
       count(DISTINCT neighbour_id) AS recommended_movies
FROM (SELECT DISTINCT id, unnest(genre_ids) AS genre_id FROM movies)
LEFT JOIN neighbour_table ON neighbour_id = id AND rank <= 10
WHERE genre_id IS NOT NULL GROUP BY genre_id
