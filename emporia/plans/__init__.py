"""Jobs and queries over the marketplace extracts and the lake."""
