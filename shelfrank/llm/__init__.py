"""Operators that prepare a text corpus for training language models.

Each operator has its own module and takes DataFrames; `queries` applies them to a directory of
tables. Nothing else in the library depends on this package.
"""
