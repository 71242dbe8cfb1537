"""Text corpus preprocessing for language model training: filtering, deduplication, mixing, tokenization and storage."""
