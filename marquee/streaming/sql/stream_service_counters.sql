-- uses: distinct_calls
SELECT 'requests' AS counter_name, endpoint, status_code::VARCHAR AS label,
       count(*) AS total FROM distinct_calls GROUP BY ALL
UNION ALL
SELECT 'recommendations_generated', endpoint, 'success', sum(coalesce(result_count, 0))::BIGINT
FROM distinct_calls WHERE endpoint = 'recommendations' AND status_code = 200 GROUP BY ALL
UNION ALL
SELECT 'search_queries', endpoint, CASE status_code WHEN 200 THEN 'success' ELSE 'error' END, count(*)
FROM distinct_calls WHERE endpoint = 'search' GROUP BY ALL
UNION ALL
SELECT 'errors', endpoint, error_type, count(*) FROM distinct_calls WHERE error_type IS NOT NULL GROUP BY ALL
