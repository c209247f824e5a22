"""Keyed ``id;name;kills`` records: parsing, counting and summing per name.

Fields are split with JVM ``String.split(";")`` semantics, so trailing empty fields do
not exist.  Names are compared exactly as written.  Both aggregations are partial
hash aggregations, so a heavy-tailed name distribution is combined map-side before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.integers import to_int32, to_int64
from tallyworks.functions.tokens import split_tokens
from tallyworks.operators.keyed import count_by_key

SEP = ";"


def _fields(lines: DataFrame, line: str = "line") -> DataFrame:
    return lines.select("line_no", F.col(line).alias("line"), split_tokens(F.col(line), SEP).alias("f"))


def parse_tally_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """``(line_no, line, record_id, name, kills, valid)``: every line with its typed fields."""
    f = _fields(lines, line)
    first = F.get(F.col("f"), 0)
    third = F.get(F.col("f"), 2)
    return f.select(
        "line_no",
        "line",
        to_int64(first).alias("record_id"),
        F.get(F.col("f"), 1).alias("name"),
        to_int32(third).alias("kills"),
    ).withColumn("valid", F.col("name").isNotNull() & F.col("kills").isNotNull())


def split_tally_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """``(line_no, record_id, name, kills, valid)`` for every line, bad values as NULL."""
    return parse_tally_lines(lines, line).drop("line")


def count_by_name(lines: DataFrame, line: str = "line") -> DataFrame:
    """``(name, records)`` over lines with at least three fields; the count is not parsed."""
    f = _fields(lines, line).where(F.size("f") >= 3)
    return count_by_key(f.select(F.get(F.col("f"), 1).alias("name")), "name", "records")


def sum_by_name(fields: DataFrame) -> DataFrame:
    """``(name, total_kills)`` over the valid rows of :func:`split_tally_fields`.

    Validity is applied inside the aggregation (and names without a valid line are
    dropped after it) rather than as a row filter, which the optimizer would push below
    the parsing projection and evaluate with its own copy of the parse.
    """
    return keyed_tally(fields).select("name", "total_kills")


def keyed_tally(fields: DataFrame) -> DataFrame:
    """``(name, records, total_kills)`` over the valid rows of :func:`split_tally_fields`.

    Conditional aggregates keep the parse in one projection (see :func:`sum_by_name`).
    """
    return (
        fields.groupBy("name")
        .agg(
            F.count_if(F.col("valid")).alias("records"),
            F.sum(F.when(F.col("valid"), F.col("kills").cast("bigint"))).alias("total_kills"),
        )
        .where(F.col("records") > 0)
    )


def rejected_tally_lines(parsed: DataFrame) -> DataFrame:
    """``(line_no, line, reason)`` for lines of :func:`parse_tally_lines` that are not valid."""
    return parsed.where(~F.col("valid")).select(
        "line_no",
        "line",
        F.when(F.col("name").isNull(), F.lit("missing name"))
        .otherwise(F.lit("missing or invalid count"))
        .alias("reason"),
    )


_DUCK_FIELDS = (
    "CASE WHEN line = '' THEN [''] WHEN rtrim(line, ';') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, ';'), ';') END"
)
_DUCK_VALID_INT = (
    "(f[3] IS NOT NULL AND regexp_full_match(f[3], '-?[0-9]+') "
    "AND TRY_CAST(f[3] AS BIGINT) BETWEEN -2147483648 AND 2147483647)"
)

# Equivalent SQL (DuckDB dialect), used by the tests, over a view named ``tally_lines``; DuckDB lists are 1-based.
SPLIT_TALLY_FIELDS_SQL = f"""
SELECT line_no,
       CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS record_id,
       f[2] AS name,
       CASE WHEN {_DUCK_VALID_INT} THEN CAST(f[3] AS INTEGER) END AS kills,
       (f[2] IS NOT NULL AND {_DUCK_VALID_INT}) AS valid
FROM (SELECT line_no, {_DUCK_FIELDS} AS f FROM tally_lines)
"""

COUNT_BY_NAME_SQL = f"""
SELECT f[2] AS name, count(*) AS records
FROM (SELECT {_DUCK_FIELDS} AS f FROM tally_lines) WHERE len(f) >= 3 GROUP BY 1
"""

SUM_BY_NAME_SQL = f"""
SELECT name, CAST(sum(kills) AS BIGINT) AS total_kills FROM ({SPLIT_TALLY_FIELDS_SQL}) WHERE valid GROUP BY 1
"""

KEYED_TALLY_SQL = f"""
SELECT name, count(*) AS records, CAST(sum(kills) AS BIGINT) AS total_kills
FROM ({SPLIT_TALLY_FIELDS_SQL}) WHERE valid GROUP BY 1
"""
