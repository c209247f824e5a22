"""Tokenising text lines the way a JVM ``String.split(sep)`` does.

``String.split`` keeps leading and inner empty tokens but drops trailing ones, and an
empty input yields one empty token.  Spark's ``split`` keeps trailing empties, so the
rule is restated with built-in expressions:

* ``''``                         -> ``['']``
* only separators (e.g. ``'  '``) -> ``[]``
* otherwise: strip trailing separators, then split keeping every inner empty token.

Everything stays a JVM expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _quote(sep: str) -> str:
    """Java-regex literal for a separator string."""
    return "\\Q" + sep + "\\E"


def split_tokens(line: Column | str, sep: str = " ") -> Column:
    """Split ``line`` on the literal ``sep`` with JVM ``String.split`` semantics.

    The split runs once per row: its result is bound to a lambda variable, so neither
    this expression nor a filter that the optimizer copies it into repeats the regex.
    A line of separators only strips to ``''``, which splits to ``['']``; dropping that
    lone empty token gives ``[]``.
    """
    col = F.col(line) if isinstance(line, str) else line
    pattern = _quote(sep)
    parts = F.split(F.regexp_replace(col, "(" + pattern + ")+\\z", ""), pattern, -1)
    cleaned = F.transform(F.array(parts), lambda a: F.filter(a, lambda x: (F.size(a) > 1) | (x != "")))
    return F.when(col == "", F.array(F.lit(""))).otherwise(F.element_at(cleaned, 1))


def distinct_items(line: Column | str, sep: str = " ") -> Column:
    """Sorted, duplicate-free, non-empty tokens of a line (a transaction's item set)."""
    toks = split_tokens(line, sep)
    return F.array_sort(F.array_distinct(F.filter(toks, lambda t: t != "")))


def chars(token: Column) -> Column:
    """The characters (Unicode code points) of a string as an array of strings."""
    return F.split(token, "", -1)
