-- uses: rating_order
SELECT * FROM rating_order WHERE rank <= 20
