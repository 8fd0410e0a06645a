-- uses: answered_lookups
SELECT request_id, rank, CASE rank WHEN 0 THEN 'not_found' ELSE 'ok' END AS status, rec_id, title, similarity
FROM answered_lookups LEFT JOIN movies ON id = rec_id WHERE endpoint = 'recommendations'
