"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents; ``jobs`` applies
them to a folder's tables.  Nothing outside this package imports it.
"""
