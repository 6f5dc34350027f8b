"""Corpus preprocessing for language model training: filtering, deduplication, redaction, tokenization and packing.

Each operator takes DataFrames and returns a DataFrame; `queries` applies them to a folder of tables. Nothing else in
the library depends on this package.
"""
