"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface and, beside it, the
report that applies the operator to the whole ``documents`` or ``pages`` table
of a folder.  Nothing outside this package imports it.
"""
