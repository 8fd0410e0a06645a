WITH bucketed AS (
    SELECT coalesce(created_at >= TIMESTAMP '2024-08-01', false) AS is_recent,
           unnest(['language', 'rating', 'overview_length']) AS feature,
           unnest([original_language, floor(vote_average)::VARCHAR,
                   CASE WHEN overview IS NOT NULL THEN least(length(overview) // 100, 10)::VARCHAR END]) AS bucket
    FROM movies
), counts AS (
    SELECT feature, count(*) FILTER (NOT is_recent) AS older, count(*) FILTER (is_recent) AS recent
    FROM bucketed GROUP BY feature, bucket
), shares AS (
    SELECT *, (older + 0.5) / sum(older + 0.5) OVER (PARTITION BY feature) AS old_share,
              (recent + 0.5) / sum(recent + 0.5) OVER (PARTITION BY feature) AS recent_share
    FROM counts
)
SELECT feature, count(older)::INT AS buckets,
       coalesce(sum(older), 0)::BIGINT AS old_movies, coalesce(sum(recent), 0)::BIGINT AS recent_movies,
       CASE WHEN old_movies > 0 AND recent_movies > 0
            THEN sum((recent_share - old_share) * ln(recent_share / old_share)) END AS psi
FROM (SELECT unnest(['language', 'rating', 'overview_length']) AS feature) LEFT JOIN shares USING (feature)
GROUP BY feature
