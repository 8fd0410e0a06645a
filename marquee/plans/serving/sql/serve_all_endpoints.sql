-- uses: checked_requests, serving_metadata, serve_hybrid_search
-- uses: answered_lookups as fresh_lookups with refreshed_cards for movies
-- uses: serve_popular_movies as fresh_popular with refreshed_cards for movies
WITH listed AS (
    SELECT request_id, movie_id AS source, rank AS place, rec_id AS listed_id, similarity FROM fresh_lookups
    UNION ALL SELECT request_id, 0, rank, movie_id, score FROM serve_hybrid_search
    UNION ALL SELECT request_id, 0, rank, movie_id, NULL FROM fresh_popular
    UNION ALL SELECT request_id, 0, 1, movie_id, NULL
              FROM checked_requests SEMI JOIN serving_metadata USING (movie_id) WHERE endpoint = 'movie'
)
SELECT request_id, coalesce(source, 0) AS source_id, coalesce(place, 0)::INT AS rank, endpoint,
       CASE WHEN reason IS NOT NULL THEN 'invalid'
            WHEN rank = 0 AND endpoint IN ('recommendations', 'movie') THEN 'not_found' ELSE 'ok' END AS status,
       s.movie_id, title, release_date, vote_average, genres, similarity
FROM checked_requests LEFT JOIN listed USING (request_id) LEFT JOIN serving_metadata s ON s.movie_id = listed_id
