SELECT p.movie_id AS movie_id, count(*) AS probes, count(*) FILTER (p.status = 'success') / count(*) AS success_rate,
       avg(p.response_time_ms) FILTER (p.status = 'success') AS avg_ms,
       avg(p.num_recommendations) FILTER (p.status = 'success') AS avg_recommendations
FROM (SELECT unnest(rec_probes) AS p FROM (SELECT DISTINCT ON (cycle_id) * FROM monitor_cycles))
WHERE p.movie_id IS NOT NULL GROUP BY ALL
