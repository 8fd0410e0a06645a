-- uses: distinct_calls, checked_requests
WITH layouts (histogram_name, source, bounds) AS (VALUES
    ('inference_seconds', 'recommendations', [0.01, 0.05, 0.1, 0.25, 0.5, 1, 2.5, 5, 10, NULL]),
    ('search_seconds', 'search', [0.01, 0.05, 0.1, 0.25, 0.5, 1, 2.5, 5, NULL]),
    ('popular_seconds', 'popular', [0.01, 0.05, 0.1, 0.25, 0.5, 1, 2.5, 5, NULL]),
    ('request_size', NULL, [1, 5, 10, 20, 50, 100, NULL])
), observed AS (
    SELECT histogram_name, response_time AS x FROM distinct_calls JOIN layouts ON source = endpoint
               WHERE status_code = 200
    UNION ALL SELECT 'request_size', top_k FROM checked_requests WHERE endpoint = 'recommendations' AND reason IS NULL
), buckets AS (
    SELECT histogram_name, generate_subscripts(bounds, 1)::INT AS bucket_no,
           unnest(bounds)::DOUBLE AS upper_bound FROM layouts
)
SELECT b.*, count(x) AS observations, coalesce(sum(x), 0) AS value_sum
FROM buckets b
LEFT JOIN observed o ON o.histogram_name = b.histogram_name AND x <= coalesce(upper_bound, 'Infinity'::DOUBLE)
GROUP BY ALL
