"""Preprocessing of text corpora and their embeddings for language model training.

Operators take and return DataFrames; `queries` applies each one to the tables in a data directory.
Nothing else in the library depends on this package.
"""
