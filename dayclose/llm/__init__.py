"""Training-data operators: tokenizing, deduplication, quality, privacy and sharding of text corpora."""
