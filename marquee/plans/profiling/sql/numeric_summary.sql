SELECT column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (SELECT unnest(['vote_average', 'vote_count', 'popularity']) AS column_name)
LEFT JOIN (
    SELECT unnest(['vote_average', 'vote_count', 'popularity']) AS column_name,
           unnest([vote_average::DOUBLE, vote_count::DOUBLE, popularity::DOUBLE]) AS x
    FROM movies) USING (column_name)
GROUP BY column_name
