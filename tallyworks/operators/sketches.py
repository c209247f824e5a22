"""Approximate and bounded-error summaries.

* Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``): every task
  keeps one fixed-size sketch per group, so memory does not grow with the data and
  sketches from separate runs or batches can be unioned.  At small cardinalities the
  sketch stores exact coupons, so small groups come out exact.
* Quantiles use ``percentile_approx`` (Greenwald-Khanna summaries merged across tasks)
  with rank error ``1 / accuracy``.
* Heavy hitters and bounded-error itemsets are computed exactly with partial
  aggregation and reported against the threshold; exact counts meet any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.timeparse import utc_day
from tallyworks.functions.tokens import split_tokens
from tallyworks.operators.activities import hashtag_texts, mention_names
from tallyworks.operators.mining import mine

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000
# One summary is kept for each stock code, so it is coarser.
PRICE_ACCURACY = 1_000
NUMBER_QUANTILES = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]


def hll_estimate(col: str, lg_k: int = HLL_LG_K) -> F.Column:
    """Estimated distinct count of ``col`` in the group, as a bigint.

    The sketch passes over empty strings, so they are added as one value.
    """
    has_empty = F.coalesce(F.max(F.when(F.col(col).cast("string") == "", 1)), F.lit(0))
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("bigint") + has_empty


def approx_distinct_customers(retail: DataFrame) -> DataFrame:
    """``(country, customers)``: estimated distinct known customers per country."""
    known = retail.where(F.col("customer_id").isNotNull()).select("country", "customer_id")
    return known.groupBy("country").agg(hll_estimate("customer_id").alias("customers"))


def approx_distinct_words(lines: DataFrame, line: str = "line") -> DataFrame:
    """``(distinct_words, tokens)``: estimated distinct tokens and the exact token count."""
    toks = lines.select(F.explode(split_tokens(F.col(line), " ")).alias("token"))
    return toks.agg(hll_estimate("token").alias("distinct_words"), F.count("*").alias("tokens"))


def approx_distinct_mentioned(activities: DataFrame) -> DataFrame:
    """``(day, names)``: estimated distinct mentioned names per UTC day of posting."""
    names = mention_names(activities.withColumn("day", utc_day(F.col("postedTime"))), keep=["day"])
    return names.groupBy("day").agg(hll_estimate("user_name").alias("names"))


def approx_number_quantiles(rows: DataFrame, probabilities: list[float] = NUMBER_QUANTILES,
                            accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``(p, value)``: approximate quantiles of every integer of the valid rows."""
    vals = rows.select(F.explode("values").alias("v"))
    q = vals.agg(F.percentile_approx("v", list(probabilities), accuracy).alias("q"))
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    return q.select(F.explode(F.arrays_zip(ps.alias("p"), F.col("q").alias("value"))).alias("z")).select(
        F.col("z.p").alias("p"), F.col("z.value").cast("int").alias("value")
    )


def approx_unit_price_quantiles(retail: DataFrame, accuracy: int = PRICE_ACCURACY) -> DataFrame:
    """``(stock_code, p50, p90, p99, lines)`` of unit price per stock code."""
    priced = retail.where(F.col("stock_code").isNotNull() & F.col("unit_price").isNotNull())
    q = priced.groupBy("stock_code").agg(
        F.percentile_approx("unit_price", [0.5, 0.9, 0.99], accuracy).alias("q"),
        F.count("*").alias("lines"),
    )
    return q.select(
        "stock_code",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
        "lines",
    )


def heavy_hashtags(activities: DataFrame, share: float = 0.005) -> DataFrame:
    """``(tag, occurrences)`` for tags with at least ``share`` of all hashtag uses.

    Counts come from a partial hash aggregation (one row per tag and task reaches the
    shuffle); the total is a scalar subquery over those counts.
    """
    counts = hashtag_texts(activities).groupBy("tag").agg(F.count("*").alias("occurrences"))
    uses = counts.select(F.sum("occurrences")).scalar()
    return counts.where(F.col("occurrences") >= F.lit(share) * uses).select("tag", "occurrences")


def approx_frequent_itemsets(baskets: DataFrame, min_support: float = 0.02) -> DataFrame:
    """``(items, size, support)``: itemsets at ``min_support`` with their exact support."""
    mined = mine(baskets, min_support, 1.0)
    return mined.itemsets.select(
        "items", "size", (F.col("freq") / F.lit(float(mined.baskets))).alias("support")
    )
