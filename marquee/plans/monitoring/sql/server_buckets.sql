-- Each server's request duration buckets per five-minute period, with the server in the place of the path.
-- uses: sample_increases
SELECT metric, instance_name AS handler_path, time_bucket(INTERVAL 5 MINUTE, scraped_at) AS window_start, bound,
       sum(increase) AS increase
FROM sample_increases
WHERE metric = 'http_request_duration_seconds_bucket' AND increase IS NOT NULL AND bound IS NOT NULL GROUP BY ALL
