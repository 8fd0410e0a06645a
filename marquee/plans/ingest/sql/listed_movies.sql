-- Every movie of every fetched page, with the cast and keywords of its newest successful responses.
WITH newest AS (
    SELECT * FROM movie_details WHERE http_status = 200
    QUALIFY row_number() OVER (PARTITION BY movie_id, detail_type ORDER BY fetched_at DESC, response_id DESC) = 1
), listed AS (
    SELECT page_id, run_id, feed, run_date, page_no,
           generate_subscripts(results, 1)::INT AS slot, unnest(results) AS movie
    FROM listing_pages
)
SELECT l.*,
       coalesce([person.name FOR person IN c.credits[1:3]], []) AS movie_cast,
       coalesce([keyword.name FOR keyword IN k.keywords], []) AS keywords
FROM listed l
LEFT JOIN newest c ON c.movie_id = l.movie.id AND c.detail_type = 'credits'
LEFT JOIN newest k ON k.movie_id = l.movie.id AND k.detail_type = 'keywords'
WHERE l.movie.id IS NOT NULL
