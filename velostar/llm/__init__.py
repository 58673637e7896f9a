"""Training-data operators: deduplication, filtering, scoring, packing and sharding of text."""
