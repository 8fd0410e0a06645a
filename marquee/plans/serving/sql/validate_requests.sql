-- uses: checked_requests
SELECT request_id, endpoint, reason IS NULL AS is_valid, reason, top_k, min_similarity, exclude_same_year
FROM checked_requests
