-- uses: answered_lookups
SELECT request_id, movie_id, rank, rec_id, similarity FROM answered_lookups WHERE endpoint = 'batch'
