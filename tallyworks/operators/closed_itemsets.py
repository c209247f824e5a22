"""Closed frequent itemsets, mined separately in each group of baskets.

An itemset is closed if no larger one lies in equally many baskets.  Closed itemsets tell the
support of every frequent itemset, and there are few of them even where a group is so
small that each subset of each basket is frequent.

The search is split by group and by the first item of the sets, where rare items come first.  The
task of an item gets the baskets that hold it.  It starts with what these have in common and adds one
item after another, each time with all that the remaining baskets then have in common.  A set
is followed only if that brings in no item that comes before the added one; otherwise another way
leads to it.  So every closed set is found exactly once and none is kept for comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.plans.storage import Workspace


def item_bits(baskets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the items in ascending order, and for each a bit vector of the baskets with it."""
    numbers, rows = np.unique(np.concatenate(baskets), return_inverse=True)
    places = np.repeat(np.arange(len(baskets)), [len(basket) for basket in baskets])
    bits = np.zeros((len(numbers), len(baskets) // 64 + 1), np.uint64)
    np.bitwise_or.at(bits, (rows, places >> 6), np.uint64(1) << (places & 63).astype(np.uint64))
    return numbers, bits


def closed_sets(baskets: list[np.ndarray], first: int, needed: int) -> Iterator[tuple[np.ndarray, int]]:
    """Closed sets in at least ``needed`` baskets whose smallest item is ``first``, with their support.

    ``baskets`` are all those with ``first``, as arrays of different numbers.
    """
    numbers, bits = item_bits(baskets)
    everywhere = np.bitwise_or.reduce(bits, axis=0)
    # Baskets, items to look at, the item added last, and the number of items before it in the set.
    start = int(np.searchsorted(numbers, first))
    waiting = [(everywhere, np.arange(len(numbers)), start, 0)]
    while waiting:
        held, items, added, before = waiting.pop()
        support = int(np.bitwise_count(held).sum())
        counts = np.bitwise_count(bits[items] & held).sum(axis=1)
        closed = items[counts == support]
        if np.searchsorted(closed, added) != before:
            continue
        yield numbers[closed], support
        items, counts = items[counts >= needed], counts[counts >= needed]
        for item in items[(items > added) & (counts < support)]:
            waiting.append((held & bits[item], items, int(item), int(np.searchsorted(closed, item))))


def _mine(rows: pd.DataFrame) -> pd.DataFrame:
    group, first, needed = rows.group.iloc[0], int(rows["first"].iloc[0]), int(rows.needed.iloc[0])
    found = list(closed_sets(rows["numbers"].tolist(), first, needed))
    sets = pd.Series([items for items, _ in found], dtype=object)
    return pd.DataFrame({"group": group, "numbers": sets, "freq": [support for _, support in found]})


def closed_itemsets(items: DataFrame, group: str, basket: str, item: str, min_support: float) -> DataFrame:
    """``(<group>, items, size, freq)``: closed itemsets of each group's baskets, items ascending.

    ``items`` has a row for each item of a basket; repeated ones count once, and rows with a missing
    group, basket or item are left out.  A set is frequent in a group of ``n`` baskets if at least
    ``ceil(min_support x n)`` of them contain it.
    """
    columns = {"group": F.col(group), "basket": F.col(basket), "item": F.col(item)}
    rows = items.select(*[column.alias(name) for name, column in columns.items()]).dropna()
    baskets = rows.select("group", "basket").distinct().groupBy("group").agg(F.count("*").alias("baskets"))
    needed = F.greatest(F.ceil(F.lit(min_support) * F.col("baskets")), F.lit(1))
    common = rows.distinct().groupBy("group", "item").agg(F.count("*").alias("holders")).join(baskets, "group")
    common = common.withColumn("needed", needed).where("holders >= needed")
    # Numbers ascend with the number of holders, so the commonest items have the smallest searches.
    number = F.row_number().over(Window.partitionBy("group").orderBy("holders", "item"))
    common = common.select("group", "item", "needed", number.alias("number"))
    # Once written, its size is known: while it is small, the join drops rare items before rows are shuffled.
    common = Workspace(items.sparkSession, "closed-itemsets").keep(common, "common")

    numbered = rows.join(common, ["group", "item"]).groupBy("group", "basket", "needed")
    numbered = numbered.agg(F.array_sort(F.collect_set("number")).alias("numbers"))
    shares = numbered.select("group", "needed", "numbers", F.explode("numbers").alias("first"))
    group_type = rows.schema["group"].dataType.simpleString()
    found = shares.groupBy("group", "first").applyInPandas(_mine, f"group {group_type}, numbers array<int>, freq long")

    named = F.transform(F.array_sort(F.collect_list(F.struct("number", "item"))), lambda entry: entry["item"])
    names = common.groupBy("group").agg(named.alias("names"))
    told = F.array_sort(F.transform("numbers", lambda number: F.element_at("names", number)))
    return found.join(names, "group").select(
        F.col("group").alias(group), told.alias("items"), F.size("numbers").alias("size"), "freq"
    )
