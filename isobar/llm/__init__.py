"""Corpus preparation for language-model training: deduplication, filtering, mixing, archives."""
