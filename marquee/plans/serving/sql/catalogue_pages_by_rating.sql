SELECT id AS movie_id, row_number() OVER (ORDER BY vote_average DESC NULLS FIRST, id) - 1 AS row_offset,
       row_offset // 10 + 1 AS page_no, title, vote_average
FROM movies
