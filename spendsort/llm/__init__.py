"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this subpackage.

Per-document operators are column functions: they need no shuffle, return identical results for
duplicate rows, and read no other columns. Cross-document operators take a DataFrame and the
names of their input columns.
"""
