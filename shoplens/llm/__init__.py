"""Preparation of language-model training data: filtering, deduplication, archives and packing."""
