-- uses: accepted_records as harvested_records with harvested_bodies for landed_movies
SELECT *, landed_at AS created_at FROM harvested_records
QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, record_id DESC) = 1
