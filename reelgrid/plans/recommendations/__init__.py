"""Recommenders, rating models and movie similarity."""
