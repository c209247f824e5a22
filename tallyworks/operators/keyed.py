"""Generic per-key counts and sums over any DataFrame.

Both are two-phase hash aggregations: each task combines its own rows per key before
the shuffle, so a key holding a large share of the rows costs one partial row per task.
Sums widen to 64 bits so totals of 32-bit values cannot wrap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.tokens import split_tokens


def count_by_key(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """``(key, n)``: rows per key value (NULL is one group)."""
    return df.groupBy(key).agg(F.count("*").alias(name))


def sum_by_key(df: DataFrame, key: str, value: str, name: str = "total") -> DataFrame:
    """``(key, total)``: 64-bit sum of ``value`` per key; NULL values are skipped."""
    return df.groupBy(key).agg(F.sum(F.col(value).cast("bigint")).alias(name))


def split_fields(lines: DataFrame, sep: str, fields: dict[str, int], line: str = "line") -> DataFrame:
    """Split ``line`` on the literal ``sep`` and name fields by position (missing -> NULL)."""
    parts = split_tokens(F.col(line), sep)
    others = [c for c in lines.columns if c != line]
    return lines.select(*others, *[F.get(parts, i).alias(name) for name, i in fields.items()])
