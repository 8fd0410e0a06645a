-- The catalogue after the top-rated records are merged and the still unknown now-playing ones are added.
-- uses: upsert_catalogue, waiting_movies
SELECT * FROM upsert_catalogue
UNION ALL BY NAME
SELECT * FROM waiting_movies WHERE id NOT IN (SELECT id FROM upsert_catalogue)
