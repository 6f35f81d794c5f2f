"""Exact and approximate word counts."""
