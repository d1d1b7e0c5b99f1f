"""LLM training data preparation: cleaning, deduplication, mixing and packing.

Nothing else in the library depends on this package.
"""
