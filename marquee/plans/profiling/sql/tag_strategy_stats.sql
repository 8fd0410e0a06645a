-- uses: tag_strategies
SELECT strategy, avg(tags_length) AS mean_length, quantile_cont(tags_length::DOUBLE, 0.5) AS median_length,
       stddev_samp(tags_length) AS std_length, count(*) FILTER (tags_length = 0) AS empty_count
FROM tag_strategies GROUP BY strategy
