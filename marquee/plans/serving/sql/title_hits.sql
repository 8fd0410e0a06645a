-- Every title that matches each valid search request.
-- DuckDB lower-cases letter by letter, so the two context rules of Unicode (dotted I, final sigma) come first.
-- uses: checked_requests, model_movies
WITH folded AS (
    SELECT text, lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), '([\p{Lu}\p{Ll}])Σ(\PL|$)', '\1ς\2', 'g'))
               AS low
    FROM (SELECT query_text AS text FROM checked_requests UNION SELECT title FROM model_movies)
), searches AS (
    SELECT request_id, top_k, regexp_replace(low, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS wanted
    FROM checked_requests JOIN folded ON text = query_text WHERE endpoint = 'search' AND reason IS NULL
)
SELECT request_id, top_k, movie_id, title,
       CASE WHEN low = wanted THEN 1.0 WHEN starts_with(low, wanted) THEN 0.9 ELSE 0.7 END::DOUBLE AS score
FROM model_movies JOIN folded ON text = title JOIN searches ON contains(low, wanted)
