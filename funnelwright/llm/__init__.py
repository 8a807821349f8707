"""Training corpus preparation: filtering, deduplication, search, tokenization and sharding."""
