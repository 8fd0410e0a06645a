-- The harvested top-rated movies as landed records.
-- uses: listed_movies, harvest_top_rated
SELECT row_number() OVER (ORDER BY page_id, slot) AS record_id, '' AS file_name, feed, run_date::TIMESTAMP AS landed_at,
       to_json(struct_insert(movie, movie_cast := movie_cast, keywords := keywords))::VARCHAR AS body
FROM listed_movies SEMI JOIN harvest_top_rated USING (page_id, slot)
