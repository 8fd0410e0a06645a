-- uses: distinct_calls
SELECT count(*) AS requests, count(*) FILTER (status_code = 200) AS successful, requests - successful AS failed,
       100 * successful / nullif(requests, 0) AS success_pct,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1000000 AS duration_seconds,
       requests / nullif(duration_seconds, 0) AS throughput,
       min(response_time) AS min_seconds, avg(response_time) AS avg_seconds, max(response_time) AS max_seconds
FROM distinct_calls
