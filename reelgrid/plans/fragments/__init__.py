"""Range and round-robin partitioning of ratings into stored fragments."""
