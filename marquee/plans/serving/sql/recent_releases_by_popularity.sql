SELECT row_number() OVER (ORDER BY popularity DESC NULLS LAST, id)::INT AS rank, (rank - 1) // 20 + 1 AS page_no,
       id AS movie_id, title, release_date, popularity
FROM movies WHERE release_date BETWEEN DATE '2024-09-02' - 7 AND DATE '2024-09-02' QUALIFY rank <= 100
