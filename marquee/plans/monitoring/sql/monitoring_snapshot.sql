WITH latest AS (
    SELECT * FROM metric_samples WHERE isfinite(sample_value)
    QUALIFY row_number() OVER (PARTITION BY instance_name, metric, handler_path, status_label,
        le ORDER BY scraped_at DESC) = 1
)
SELECT instance_name, max(scraped_at) AS last_seen,
       coalesce(sum(sample_value) FILTER (metric = 'model_loaded'), 0) <> 0 AS model_loaded,
       coalesce(sum(sample_value) FILTER (metric = 'model_total_movies'), 0) AS model_total_movies,
       coalesce(sum(sample_value) FILTER (metric = 'model_vocabulary_size'), 0) AS model_vocabulary_size,
       coalesce(sum(sample_value) FILTER (metric = 'cache_size'), 0) AS cache_size,
       coalesce(sum(sample_value) FILTER (metric = 'cache_hits_total'), 0) AS cache_hits_total,
       coalesce(sum(sample_value) FILTER (metric = 'cache_misses_total'), 0) AS cache_misses_total,
       coalesce(sum(sample_value) FILTER (metric = 'recommendations_generated_total'), 0)
           AS recommendations_generated_total,
       coalesce(cache_hits_total / nullif(cache_hits_total + cache_misses_total, 0), 0) AS cache_hit_rate
FROM (SELECT DISTINCT instance_name FROM metric_samples) LEFT JOIN latest USING (instance_name)
GROUP BY instance_name
