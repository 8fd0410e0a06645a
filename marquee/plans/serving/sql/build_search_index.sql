-- uses: checked_requests, title_hits, content_hits
WITH asked AS (
    SELECT query_text, min(request_id) AS request_id
    FROM checked_requests WHERE endpoint = 'search' AND reason IS NULL GROUP BY ALL
), by_title AS (
    SELECT request_id, count(*) AS found, first(movie_id ORDER BY score DESC, length(title), movie_id) AS best
    FROM title_hits GROUP BY ALL
), by_content AS (
    SELECT request_id, count(*) AS found, first(movie_id ORDER BY round(similarity, 9) DESC, movie_id) AS best
    FROM content_hits GROUP BY ALL
)
SELECT query_text, coalesce(t.found, 0) AS title_matches, t.best AS best_title_id,
       coalesce(c.found, 0) AS content_matches, c.best AS best_content_id
FROM asked LEFT JOIN by_title t USING (request_id) LEFT JOIN by_content c USING (request_id)
