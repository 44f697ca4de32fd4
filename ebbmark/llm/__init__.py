"""Operators that prepare a text corpus for training language models.

Each operator takes DataFrames and returns a DataFrame. ``queries`` applies them to a folder of Parquet tables.
Nothing else in the library depends on this package.
"""
