"""Training corpus preparation: extraction, filtering, deduplication, tokenization and search."""
