-- uses: probe_summary
SELECT instance_name, date_trunc('hour', ts) - to_hours(back) AS window_start, count(*) AS cycles,
       count(*) FILTER (health_status = 'healthy') / count(*) AS uptime,
       avg(health_ms) FILTER (isfinite(health_ms)) AS health_ms, avg(rec_success_rate) AS rec_success_rate
FROM probe_summary, range(24) AS steps (back) GROUP BY ALL
