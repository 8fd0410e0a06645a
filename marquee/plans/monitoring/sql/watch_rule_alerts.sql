-- uses: sample_increases
-- uses: bucket_latency_quantiles as server_latency with server_buckets for windowed_buckets
WITH periods AS (
    SELECT instance_name, time_bucket(INTERVAL 5 MINUTE, scraped_at) AS window_start,
           min(sample_value) FILTER (metric = 'model_loaded') AS loaded,
           coalesce(sum(increase) FILTER (metric = 'http_requests_total' AND status_label = '5xx'), 0)
               / nullif(sum(increase) FILTER (metric = 'http_requests_total'), 0) AS error_share,
           coalesce(sum(increase) FILTER (metric = 'cache_hits_total'), 0)
               / nullif(sum(increase) FILTER (metric IN ('cache_hits_total', 'cache_misses_total')), 0) AS hit_rate
    FROM sample_increases GROUP BY ALL
)
SELECT instance_name, window_start, 'MODEL_NOT_LOADED' AS rule_name,
       loaded AS observed FROM periods WHERE round(loaded, 9) = 0
UNION ALL SELECT handler_path, window_start, 'HIGH_LATENCY', p95 FROM server_latency WHERE round(p95, 9) > 2
UNION ALL SELECT instance_name, window_start, 'HIGH_ERROR_RATE',
error_share FROM periods WHERE round(error_share, 9) > 0.05
UNION ALL SELECT instance_name, window_start, 'LOW_CACHE_HIT_RATE', hit_rate FROM periods WHERE round(hit_rate, 9) < 0.7
