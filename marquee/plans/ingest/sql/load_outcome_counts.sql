-- uses: parse_landed_records
WITH outcomes AS (
    SELECT file_name, landed_at, record_id, CASE
        WHEN reject_reason IS NOT NULL THEN 'rejected'
        WHEN id NOT IN (SELECT id FROM movies)
         AND row_number() OVER (PARTITION BY id ORDER BY landed_at, record_id) = 1 THEN 'inserted'
        WHEN feed = 'top_rated' THEN 'updated' ELSE 'skipped' END AS outcome
    FROM landed_movies JOIN parse_landed_records USING (record_id)
), running AS (
    SELECT *, count(*) FILTER (outcome = 'inserted') OVER (ORDER BY landed_at, record_id) AS added FROM outcomes
)
SELECT file_name, count(*) AS records,
       count(*) FILTER (outcome = 'inserted') AS inserted, count(*) FILTER (outcome = 'updated') AS updated,
       count(*) FILTER (outcome = 'skipped') AS skipped, count(*) FILTER (outcome = 'rejected') AS rejected,
       (SELECT count(*) FROM movies) + max(added) AS total_after
FROM running GROUP BY file_name
