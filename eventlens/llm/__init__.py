"""Text corpus preparation for LLM training: filtering, deduplication, redaction, packing and sharding."""
