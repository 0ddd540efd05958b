"""Text-corpus preparation for training data: duplicates, quality, toxicity, packing, search."""
