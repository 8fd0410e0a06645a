-- uses: distinct_calls
SELECT endpoint, date_trunc('minute', ts) - to_minutes(back) AS window_start, count(*) AS requests,
       requests / 300 AS per_second, count(*) FILTER (status_code BETWEEN 500 AND 599) AS server_errors,
       server_errors > 0.05 * requests AS high_error_rate
FROM distinct_calls, range(5) AS steps (back) GROUP BY endpoint, window_start
