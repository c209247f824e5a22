"""Top-k reports with an explicit 1-based rank.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every partition keeps its
own k best rows and only those reach the final merge, so no task ever sees more than
``k x partitions`` rows.  The rank is numbered afterwards over those k rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.plans.storage import Workspace


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` under ``order`` (a total order), with ``rank`` 1..k."""
    best = df.orderBy(*order).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *[c for c in df.columns])


def numbered(placed: DataFrame, stretch: list[str], columns: list[str], number: str) -> DataFrame:
    """``columns`` with a dense 1-based ``number`` over rows that are in order already.

    The columns in ``stretch`` order the stretches that the rows were read or sorted in, and
    ``place`` counts the rows of each without gaps.  ``placed`` must be a written table: a
    second pass over a query may cut its stretches elsewhere.  Only one row for each
    stretch is seen by a single task.
    """
    sizes = placed.groupBy(stretch).agg(F.count("*").alias("rows"), F.min("place").alias("first"))
    earlier = F.sum("rows").over(Window.orderBy(*stretch).rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select(*stretch, (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"))
    return placed.join(starts, stretch).select((F.col("shift") + F.col("place") + 1).alias(number), *columns)


def ranked_all(df: DataFrame, order: list[Column]) -> DataFrame:
    """Every row of ``df`` with a dense 1-based ``rank`` under the total order ``order``.

    The rows are sorted over all tasks and written once with the task and place they have
    there; the ranks are computed from that table.
    """
    placed = df.orderBy(*order).select(
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"), *df.columns
    )
    return numbered(Workspace(df.sparkSession, "ranking").keep(placed, "sorted"), ["part"], df.columns, "rank")
