-- uses: distinct_calls
SELECT grain, date_trunc(grain, ts) AS period_start, count(*) AS requests,
       avg((status_code = 200)::INT) AS success_rate,
       1000 * avg(response_time) AS avg_ms
FROM distinct_calls, (VALUES ('hour'), ('day')) AS grains (grain) GROUP BY ALL
