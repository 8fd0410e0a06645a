-- uses: checked_requests, serve_recommendations
SELECT request_id, coalesce(min(status), 'invalid') AS status,
       coalesce(list(rec_id ORDER BY rank) FILTER (rank > 0), []) AS rec_ids,
       min(similarity) FILTER (rank = 1) AS top_similarity
FROM checked_requests LEFT JOIN serve_recommendations USING (request_id)
WHERE endpoint = 'recommendations' GROUP BY request_id
