"""Text corpus preprocessing for language-model training: scoring, deduplication, tokenization and packing.

Each module provides one operator and a built-in job that runs it on a folder of Parquet tables. Nothing else in the
library depends on this package.
"""
