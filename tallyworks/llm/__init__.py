"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface; ``queries`` applies the
operators to the tables ``documents``, ``pages`` and ``benchmark``.
"""
