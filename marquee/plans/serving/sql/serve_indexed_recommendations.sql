-- uses: serve_recommendation_cards
SELECT * FROM serve_recommendation_cards
