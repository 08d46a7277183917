"""Constraint-enforced loading, integrity checks and updates for the movie database."""
