-- uses: checked_requests, rating_order
SELECT request_id, o.* FROM checked_requests JOIN rating_order o ON rank <= top_k
WHERE endpoint = 'popular' AND reason IS NULL
