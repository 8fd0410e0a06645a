-- uses: upsert_catalogue
SELECT id, title, release_date, popularity, vote_average, vote_count, keywords, created_at,
       updated_at FROM upsert_catalogue
