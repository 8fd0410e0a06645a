-- The valid search requests, shaped like model movies so that their terms are counted the same way.
-- uses: checked_requests
SELECT request_id AS movie_id, replace(query_text, 'İ', 'i ') AS tags, top_k
FROM checked_requests WHERE endpoint = 'search' AND reason IS NULL
