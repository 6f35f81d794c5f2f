"""Clustering, propensity and recommendation models trained on customer and event data."""
