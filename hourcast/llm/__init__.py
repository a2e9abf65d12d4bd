"""Preparing documents for language-model training: filtering, deduplication, tokens, packing, search."""
