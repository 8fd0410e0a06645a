-- uses: accepted_records
WITH winners AS (
    SELECT *, min(landed_at) OVER (PARTITION BY id) AS first_landed_at
    FROM accepted_records WHERE feed = 'top_rated'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, record_id DESC) = 1
)
SELECT * FROM movies WHERE id NOT IN (SELECT id FROM winners)
UNION ALL BY NAME
SELECT w.* EXCLUDE (record_id, feed, landed_at, first_landed_at),
       CASE WHEN m.id IS NULL THEN first_landed_at ELSE m.created_at END AS created_at, landed_at AS updated_at
FROM winners w LEFT JOIN movies m ON m.id = w.id
