-- uses: checked_requests, model_movies
WITH ordered AS (
    SELECT *, row_number() OVER arrival AS place, count(*) FILTER (endpoint = 'clear_cache') OVER arrival AS filling
    FROM checked_requests WINDOW arrival AS (ORDER BY received_at, request_id)
), lookups AS (
    SELECT *, min(place) OVER (PARTITION BY filling, movie_id, top_k, min_similarity, exclude_same_year) AS first_place
    FROM ordered
    WHERE endpoint = 'recommendations' AND reason IS NULL AND movie_id IN (SELECT movie_id FROM model_movies)
), judged AS (
    SELECT received_at::DATE AS day,
           place > first_place AND dense_rank() OVER (PARTITION BY filling ORDER BY first_place) <= 1000 AS is_hit
    FROM lookups
)
SELECT day, count(*) FILTER (is_hit) AS hits, count(*) FILTER (NOT is_hit) AS misses, hits / count(*) AS hit_ratio
FROM judged GROUP BY day
