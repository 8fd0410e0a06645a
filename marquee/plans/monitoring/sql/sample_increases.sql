-- Each finite sample once, with its increase on the previous one of its series; null for the first.
SELECT *, CASE WHEN sample_value < lag(sample_value) OVER series THEN sample_value
               ELSE sample_value - lag(sample_value) OVER series END AS increase,
       CASE WHEN regexp_full_match(le, '\+Inf|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(le AS DOUBLE) END
           AS bound
FROM (SELECT DISTINCT * FROM metric_samples WHERE isfinite(sample_value))
WINDOW series AS (PARTITION BY instance_name, metric, handler_path, status_label, le ORDER BY scraped_at)
