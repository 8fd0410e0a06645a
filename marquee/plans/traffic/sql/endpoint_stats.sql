-- uses: distinct_calls
SELECT endpoint, count(*) AS requests, count(*) FILTER (status_code = 200) AS successful,
       successful / requests AS success_rate, avg(response_time) AS avg_seconds
FROM distinct_calls GROUP BY endpoint
