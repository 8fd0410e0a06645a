-- uses: serve_hybrid_search
SELECT * FROM serve_hybrid_search
