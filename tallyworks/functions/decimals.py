"""Exact sums of amounts whose prices are doubles.

A price means the shortest decimal that reads back as the same double.  It is split into its
digits and an exponent, so that amounts of one exponent add up as whole numbers and nothing is rounded
before the end.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Context, Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXACT = Context(prec=800, rounding=ROUND_HALF_UP)
LARGEST = Decimal(10) ** 36

PRICE = T.StructType([T.StructField("digits", T.LongType()), T.StructField("exponent", T.IntegerType())])


@F.pandas_udf(PRICE)
def shortest_decimal(values: pd.Series) -> pd.DataFrame:
    """The price as ``digits x 10^exponent``; finite values only."""
    parts = [Decimal(repr(value)).as_tuple() for value in values.tolist()]
    digits = [int("".join(map(str, part.digits))) * (-1 if part.sign else 1) for part in parts]
    return pd.DataFrame({"digits": digits, "exponent": [part.exponent for part in parts]})


def rounded_sum(parts: list[dict]) -> Decimal | None:
    """The sum of ``total x 10^exponent``, rounded half away from zero to two places; None beyond 36 digits."""
    exact = Decimal(0)
    for part in parts:
        if part["total"] is None:
            return None
        exact = EXACT.add(exact, EXACT.scaleb(part["total"], part["exponent"]))
    rounded = exact.quantize(Decimal("0.01"), context=EXACT)
    return rounded if abs(rounded) < LARGEST else None


@F.pandas_udf(T.DecimalType(38, 2))
def exact_total(parts: pd.Series) -> pd.Series:
    """See :func:`rounded_sum`, for an array of ``struct<exponent, total>``."""
    return pd.Series([rounded_sum(list(some)) for some in parts], dtype=object)


def exact_amounts(lines: DataFrame, key: str, units: str, price: str, name: str) -> DataFrame:
    """``key`` with the exact sum of units x price, rounded to two places, as ``name``.

    Lines of one price are counted together, and totals of one exponent added up, before anything
    is gathered, so a key gathers one total for each exponent.
    """
    priced = lines.groupBy(key, price).agg(F.sum(F.col(units).cast("long")).alias("units"))
    priced = priced.select(key, F.col("units").cast("decimal(19,0)").alias("units"), shortest_decimal(price).alias("price"))
    totals = priced.groupBy(key, F.col("price.exponent").alias("exponent")).agg(
        F.try_sum(F.col("units") * F.col("price.digits").cast("decimal(18,0)")).alias("total")
    )
    parts = totals.groupBy(key).agg(F.collect_list(F.struct("exponent", "total")).alias("parts"))
    return parts.select(key, exact_total("parts").alias(name))
