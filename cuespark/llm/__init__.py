"""Preparation of text corpora for training language models: filters, deduplication, search, scoring and packing."""
