-- uses: last_day_cycles
SELECT instance_name, count(*) AS cycles, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (health_status = 'healthy') / count(*) AS uptime,
       avg(health_ms) FILTER (isfinite(health_ms)) AS health_ms, avg(rec_success_rate) AS rec_success_rate,
       avg(rec_ms) FILTER (isfinite(rec_ms)) AS rec_ms, avg(avg_recommendations) AS avg_recommendations,
       avg(avg_similarity) FILTER (isfinite(avg_similarity)) AS avg_similarity,
       avg(search_success_rate) AS search_success_rate, avg(search_ms) FILTER (isfinite(search_ms)) AS search_ms
FROM last_day_cycles GROUP BY instance_name
