-- The increase of each histogram bucket in each sliding window.
-- uses: sample_increases
SELECT metric, handler_path, date_trunc('minute', scraped_at) - to_minutes(back) AS window_start, bound,
       sum(increase) AS increase
FROM sample_increases, range(5) AS steps (back)
WHERE ends_with(metric, '_bucket') AND increase IS NOT NULL AND bound IS NOT NULL GROUP BY ALL
