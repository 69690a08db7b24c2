"""The movie recommender: alternating least squares (ALS) training, scoring, ranking and tuning."""
