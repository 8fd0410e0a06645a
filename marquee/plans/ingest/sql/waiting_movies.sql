-- The first delivery of each now-playing movie that the catalogue lacks.
-- uses: accepted_records
SELECT *, landed_at AS created_at FROM accepted_records
WHERE feed = 'now_playing' AND id NOT IN (SELECT id FROM movies)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at, record_id DESC) = 1
