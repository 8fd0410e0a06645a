SELECT row_number() OVER (ORDER BY count(*) DESC, actor)::INT AS rank, actor, count(*) AS entries
FROM (SELECT unnest(movie_cast[1:5]) AS actor FROM movies)
WHERE actor IS NOT NULL GROUP BY actor QUALIFY rank <= 20
