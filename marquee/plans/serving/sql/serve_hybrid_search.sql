-- uses: checked_requests, title_search, content_search
WITH lengths AS (
    SELECT request_id, top_k FROM checked_requests
), by_title AS (
    SELECT t.*, 'title' AS matched_by FROM title_search t JOIN lengths USING (request_id) WHERE rank <= top_k // 2
), by_content AS (
    SELECT c.*, 'content' FROM content_search c JOIN lengths USING (request_id)
               ANTI JOIN by_title USING (request_id, movie_id)
    WHERE rank <= CASE WHEN request_id IN (SELECT request_id FROM by_title) THEN top_k // 2 ELSE top_k END
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY matched_by DESC, hits.rank)::INT AS rank,
       movie_id, title, matched_by, score
FROM (SELECT * FROM by_title UNION ALL SELECT * FROM by_content) AS hits
