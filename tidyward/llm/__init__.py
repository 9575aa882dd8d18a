"""Corpus preparation for language models: deduplication, filtering, tokenisation, packing and search."""
