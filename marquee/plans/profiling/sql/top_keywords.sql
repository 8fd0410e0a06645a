SELECT row_number() OVER (ORDER BY count(*) DESC, keyword)::INT AS rank, keyword, count(*) AS entries
FROM (SELECT unnest(keywords) AS keyword FROM movies)
WHERE keyword IS NOT NULL GROUP BY keyword QUALIFY rank <= 30
