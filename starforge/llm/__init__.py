"""Operators for preparing language-model training data: scoring, deduplication, mixing, search, tokens, storage."""
