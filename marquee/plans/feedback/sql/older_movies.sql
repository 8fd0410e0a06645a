-- The catalogue that the production model was trained on.
SELECT * FROM movies WHERE created_at IS NULL OR created_at < TIMESTAMP '2024-08-01'
