"""Corpus preparation for language-model training: extraction, filtering, deduplication, packing and storage.

Operators take and return DataFrames; ``jobs`` applies each to its input table. Operators that add columns
overwrite existing columns of the same name and preserve all others.
"""
