"""DataFrame transformations for the recommender."""
