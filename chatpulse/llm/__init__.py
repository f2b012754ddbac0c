"""Preparation of language-model training data: filtering, deduplication, mixing, formatting, sharding."""
