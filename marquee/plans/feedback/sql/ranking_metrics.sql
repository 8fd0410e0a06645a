-- uses: user_likes, model_movies, neighbour_table
WITH listed AS (
    SELECT seed.user_id, seed.relevant, rank, neighbour_id, other.movie_id IS NOT NULL AS is_hit
    FROM user_likes seed
    LEFT JOIN neighbour_table t ON t.movie_id = seed.movie_id AND rank <= 5
    LEFT JOIN user_likes other ON other.user_id = seed.user_id AND other.movie_id = neighbour_id
    WHERE seed.place = 1
), per_user AS (
    SELECT count(*) FILTER (is_hit) AS hits, relevant, coalesce(sum(1 / log2(rank + 1)) FILTER (is_hit), 0) AS gain,
           list_sum([1 / log2(r + 2) FOR r IN range(least(relevant, 5))]) AS ideal
    FROM listed GROUP BY user_id, relevant
)
SELECT count(*) AS users, avg(hits / 5) AS precision_at_5, avg(hits / relevant) AS recall_at_5,
       avg(gain / ideal) AS ndcg_at_5,
       (SELECT count(DISTINCT neighbour_id) FROM listed) / (SELECT nullif(count(*), 0) FROM model_movies) AS coverage
FROM per_user
