-- uses: sample_increases
SELECT metric, handler_path, status_label, date_trunc('minute', scraped_at) - to_minutes(back) AS window_start,
       sum(increase) AS increase, sum(increase) / 300 AS per_second
FROM sample_increases, range(5) AS steps (back)
WHERE ends_with(metric, '_total') AND increase IS NOT NULL GROUP BY ALL
