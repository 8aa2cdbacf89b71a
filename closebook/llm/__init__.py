"""Preparation of training text: URL rules, deduplication, quality and toxicity
filters, decontamination, tokenization and sharding."""
