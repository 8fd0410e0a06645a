SELECT p.query_text AS query_text, count(*) AS probes,
       count(*) FILTER (p.status = 'success') / count(*) AS success_rate,
       avg(p.response_time_ms) FILTER (p.status = 'success') AS avg_ms,
       avg(p.num_results) FILTER (p.status = 'success') AS avg_results
FROM (SELECT unnest(search_probes) AS p FROM (SELECT DISTINCT ON (cycle_id) * FROM monitor_cycles))
WHERE p.query_text IS NOT NULL GROUP BY ALL
