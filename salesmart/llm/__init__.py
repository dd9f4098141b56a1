"""Corpus preparation for language-model training: scoring, deduplication, scans and token output.

Each module holds one operator as a function from DataFrames to DataFrames;
``queries`` applies them to the stored tables.  Nothing outside this
subpackage depends on it.
"""
