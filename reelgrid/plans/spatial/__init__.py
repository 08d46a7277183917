"""Spatial queries and joins on points and rectangles."""
