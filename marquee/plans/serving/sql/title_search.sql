-- uses: title_hits
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, length(title), movie_id)::INT
           AS rank,
       movie_id, title, score
FROM title_hits QUALIFY rank <= top_k
