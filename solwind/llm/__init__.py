"""Training-data operators: deduplication, language and quality scoring, mixing, packing, search and extraction."""
