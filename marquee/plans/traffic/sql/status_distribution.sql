-- uses: distinct_calls
SELECT status_code, count(*) AS requests, 100 * requests / sum(requests) OVER () AS share_pct
FROM distinct_calls GROUP BY status_code
