-- uses: movie_features
WITH names (place, feature) AS (
    VALUES (1, 'cast_count'), (2, 'keyword_count'), (3, 'overview_length'), (4, 'vote_average')
), measured AS (
    SELECT [cast_count, keyword_count, overview_length, vote_average::DOUBLE] AS x
    FROM movie_features JOIN movies ON id = movie_id
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(x[a.place] + x[b.place]) AS pairs,
       nullif(corr(x[a.place], x[b.place]), 'NaN'::DOUBLE) AS correlation
FROM names a JOIN names b ON a.place < b.place LEFT JOIN measured ON true
GROUP BY ALL
