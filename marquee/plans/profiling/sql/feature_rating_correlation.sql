-- uses: feature_correlation_matrix
SELECT feature_a AS feature, pairs, correlation FROM feature_correlation_matrix WHERE feature_b = 'vote_average'
