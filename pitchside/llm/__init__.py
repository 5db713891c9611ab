"""Operators for building language-model training data: search, deduplication, filtering,
formatting, mixing and sharding of text corpora, each a function of DataFrames."""
