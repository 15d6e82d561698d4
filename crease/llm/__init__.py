"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns a lazy DataFrame; ``*_at``
functions apply one to the tables in a folder. Nothing outside this
subpackage imports it.
"""
