"""Operators that prepare text for training language models: deduplication,
decontamination, filtering, mixing, tokenization and sharding of document tables."""
