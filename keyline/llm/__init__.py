"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames. The jobs over the stored tables
are in ``jobs``; nothing outside this subpackage imports it.
"""
