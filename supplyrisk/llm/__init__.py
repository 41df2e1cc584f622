"""Corpus preparation for language-model training: quality, privacy, duplicates, mixing, tokens, shards, search."""
