-- uses: windowed_buckets
WITH raised AS (
    SELECT *, max(increase) OVER (PARTITION BY metric, handler_path, window_start ORDER BY bound) AS reached
    FROM windowed_buckets
), histograms AS (
    SELECT metric, handler_path, window_start, max(reached) FILTER (isinf(bound)) AS observations,
           [0] || list(bound ORDER BY bound) AS bounds, [0] || list(reached ORDER BY bound) AS counts
    FROM raised GROUP BY ALL HAVING observations > 0 AND isfinite(min(bound))
), located AS (
    SELECT *, list_position([c * 100 >= q * observations FOR c IN counts], true) AS i
    FROM histograms, (VALUES (50), (95), (99)) AS wanted (q)
), estimates AS (
    SELECT *, bounds[i - 1] + CASE WHEN isinf(bounds[i]) THEN 0 ELSE
        (bounds[i] - bounds[i - 1]) * (q * observations / 100 - counts[i - 1]) / (counts[i] - counts[i - 1]) END AS x
    FROM located
)
SELECT metric, handler_path, window_start, observations,
       max(x) FILTER (q = 50) AS p50, max(x) FILTER (q = 95) AS p95, max(x) FILTER (q = 99) AS p99
FROM estimates GROUP BY ALL
