"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Unless documented otherwise, each operator
takes a DataFrame with an integer ``doc_id`` and a ``text`` column, ignores all other columns, and
treats null text as an empty string.
"""
