-- Each request once, with its defaults and the first limit that it breaks.
SELECT *, CASE
    WHEN endpoint NOT IN ('recommendations', 'batch', 'search', 'movie', 'popular', 'random', 'clear_cache')
        THEN 'unknown_endpoint'
    WHEN endpoint IN ('recommendations', 'movie') AND movie_id IS NULL THEN 'missing_movie'
    WHEN endpoint = 'batch' AND (movie_ids IS NULL OR list_count(movie_ids) < len(movie_ids)) THEN 'missing_movie'
    WHEN endpoint = 'popular' AND top_k NOT BETWEEN 1 AND 100 THEN 'bad_top_k'
    WHEN endpoint IN ('recommendations', 'batch', 'search', 'random') AND top_k NOT BETWEEN 1 AND 50 THEN 'bad_top_k'
    WHEN endpoint IN ('recommendations', 'batch') AND min_similarity NOT BETWEEN 0 AND 1 THEN 'bad_min_similarity'
    WHEN endpoint = 'search' AND (query_text IS NULL OR length(query_text) < 3) THEN 'short_query'
    WHEN endpoint = 'batch' AND len(movie_ids) > 20 THEN 'batch_too_large' END AS reason
FROM (
    SELECT DISTINCT * REPLACE (
        coalesce(top_k, CASE endpoint WHEN 'popular' THEN 20 ELSE 10 END) AS top_k,
        coalesce(min_similarity, 0) AS min_similarity, coalesce(exclude_same_year, false) AS exclude_same_year)
    FROM api_requests)
