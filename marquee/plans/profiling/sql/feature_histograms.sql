-- uses: movie_features, tag_strategies
WITH measured (measure, bins, x) AS (
    SELECT 'overview_chars', 50, length(overview) FROM movies WHERE overview IS NOT NULL
    UNION ALL SELECT 'overview_words', 50, len(regexp_extract_all(overview, '[^\t-\r\x{85}\pZ]+'))
              FROM movies WHERE overview IS NOT NULL
    UNION ALL SELECT 'cast_count', 20, cast_count FROM movie_features
    UNION ALL SELECT 'keyword_count', 20, keyword_count FROM movie_features
    UNION ALL SELECT 'overview_length', 30, overview_length FROM movie_features
    UNION ALL SELECT 'completeness', 4, completeness FROM movie_features
    UNION ALL SELECT strategy, 30, tags_length FROM tag_strategies
), ranges AS (
    -- In halves, which keeps the widened range of a constant measure in whole numbers.
    SELECT measure, bins, 2 * min(x) - (min(x) = max(x))::INT AS lo, 2 * max(x) + (min(x) = max(x))::INT AS hi
    FROM measured GROUP BY measure, bins
), counts AS (
    SELECT measure, least((2 * x - lo) * bins // (hi - lo), bins - 1) AS bin, count(*) AS movie_count
    FROM measured JOIN ranges USING (measure, bins) GROUP BY ALL
)
SELECT measure, bin::INT AS bin, (lo + bin * (hi - lo) / bins) / 2 AS lower_edge,
       (lo + (bin + 1) * (hi - lo) / bins) / 2 AS upper_edge, coalesce(movie_count, 0) AS movie_count
FROM (SELECT *, unnest(range(bins)) AS bin FROM ranges) LEFT JOIN counts USING (measure, bin)
