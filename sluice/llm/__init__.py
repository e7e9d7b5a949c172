"""Preparation of training text for language models: filters, deduplication, mixing, sharding and scoring."""
