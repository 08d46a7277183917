"""Streaming jobs, backfilled from the raw tables."""
