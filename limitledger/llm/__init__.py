"""Operators that prepare text corpora for training language models.

Each operator takes DataFrames and returns DataFrames; ``queries`` applies them to a folder
of Parquet tables.  Nothing else in the library imports this package.
"""
