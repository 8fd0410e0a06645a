"""Jobs based on user ratings: evaluation, model promotion, collaborative filtering and personalised recommendations."""
