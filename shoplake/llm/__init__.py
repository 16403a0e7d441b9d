"""Training-data preparation: filters, deduplication, tokenization and packing of text documents."""
