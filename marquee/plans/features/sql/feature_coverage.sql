-- uses: movie_features
SELECT feature, covered, total_movies, 100 * covered / nullif(total_movies, 0) AS coverage_pct,
       coverage_pct < 90 AS is_low
FROM (
    SELECT unnest(['overview', 'cast', 'keywords']) AS feature, count(*) AS total_movies,
           unnest([count(*) FILTER (has_overview), count(*) FILTER (has_cast), count(*) FILTER (has_keywords)])
               AS covered
    FROM movie_features)
