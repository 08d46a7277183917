"""Reports on movies, genres and tags."""
