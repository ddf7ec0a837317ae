"""Operators that prepare a text corpus for training language models.

Each takes and returns DataFrames. Documents have an integer ``doc_id`` and a ``text`` column;
operators document any other required columns. Nothing else in the library depends on this package.
"""
