"""Spatiotemporal analysis of taxi pickups: hot zones, hot cells and demand."""
