"""Text preprocessing for language-model training: filtering, deduplication, redaction, tokenization and packing."""
