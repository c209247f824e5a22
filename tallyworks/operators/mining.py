"""Frequent itemsets and association rules with Spark's parallel FP-growth.

``pyspark.ml.fpm.FPGrowth`` counts items in a distributed pass, orders each
transaction's frequent items by descending frequency, ships the prefix ending at each
item to the partition that owns that item, and grows a local FP-tree per item group --
the PFP algorithm.  No task receives a whole table, and the hottest item ranks first,
so its conditional transactions are the item alone.

Conventions used by every operator here:

* a basket is a duplicate-free array of item strings (empty baskets count in ``N``);
* an itemset is frequent when at least ``ceil(min_support * N)`` baskets contain it,
  with the product computed in double precision;
* ``items`` are returned sorted ascending with their ``size`` and ``freq``;
* rules have a single consequent: ``X - {y} => y`` for every frequent ``X`` and ``y`` in ``X``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.formatting import format_itemset, format_rule
from tallyworks.functions.tokens import distinct_items
from tallyworks.operators.ranking import ranked_all
from tallyworks.plans.storage import run_folder
from tallyworks.sources.io import write_table


@dataclass
class MinedBaskets:
    """Frequent itemsets and rules from one FP-growth fit over the same baskets."""

    itemsets: DataFrame
    rules: DataFrame
    baskets: int


def mine(
    baskets: DataFrame,
    min_support: float,
    min_confidence: float = 0.0,
    items: str = "items",
    num_partitions: int | None = None,
    location: str | None = None,
) -> MinedBaskets:
    """Fit FP-growth once and expose itemsets and rules as ordinary DataFrames.

    The model's itemsets are backed by a lazy RDD that would re-run the whole mining
    on every action, so they are written once as a table (one pass, lineage cut) and the
    rules are derived from it.  ``location`` is the folder of that table, by default a
    fresh one in the session's shared checkpoint folder.
    ``num_partitions`` sets the parallelism of the growth phase; by default it follows
    the input, which AQE may have shrunk, so large inputs should pass it explicitly.
    """
    data = baskets.select(F.col(items).alias("items")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = data.count()
        fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
        if num_partitions:
            fp = fp.setNumPartitions(num_partitions)
        model = fp.fit(data)
        found = model.freqItemsets.select(
            F.array_sort("items").alias("items"),
            F.size("items").cast("int").alias("size"),
            F.col("freq").cast("bigint").alias("freq"),
        )
        itemsets = write_table(found, location or run_folder(baskets.sparkSession, "frequent_itemsets"))
    finally:
        data.unpersist()
    return MinedBaskets(itemsets=itemsets, rules=rules_from_itemsets(itemsets, n, min_confidence), baskets=n)


def rules_from_itemsets(itemsets: DataFrame, baskets: int, min_confidence: float) -> DataFrame:
    """Single-consequent rules ``X - {y} => y`` from a complete table of frequent itemsets.

    Each itemset of size ``k >= 2`` yields its ``k`` (antecedent, consequent) splits --
    linear in the output, no pairs -- joined to the antecedent's and the consequent's
    own frequencies.  Downward closure guarantees both are in the table.
    """
    n = float(baskets)
    splits = itemsets.where(F.col("size") >= 2).select(
        F.col("freq").alias("freq_union"), "items", F.posexplode("items").alias("drop_pos", "consequent")
    ).select(
        F.filter("items", lambda x, i: i != F.col("drop_pos")).alias("antecedent"), "consequent", "freq_union"
    )
    antecedents = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("freq_antecedent"))
    singles = itemsets.where(F.col("size") == 1).select(
        F.col("items").getItem(0).alias("consequent"), F.col("freq").alias("freq_consequent")
    )
    joined = splits.join(antecedents, "antecedent").join(singles, "consequent")
    confidence = F.col("freq_union").cast("double") / F.col("freq_antecedent").cast("double")
    return joined.select(
        "antecedent",
        "consequent",
        confidence.alias("confidence"),
        (F.col("freq_union").cast("double") / F.lit(n)).alias("support"),
        (confidence / (F.col("freq_consequent").cast("double") / F.lit(n))).alias("lift"),
    ).where(F.col("confidence") >= F.lit(min_confidence))


def frequent_itemsets(baskets: DataFrame, min_support: float, items: str = "items",
                      num_partitions: int | None = None) -> DataFrame:
    """``(items, size, freq)`` of every frequent itemset, of any size."""
    return mine(baskets, min_support, 1.0, items, num_partitions).itemsets


def association_rules(baskets: DataFrame, min_support: float, min_confidence: float,
                      items: str = "items", num_partitions: int | None = None) -> DataFrame:
    """``(antecedent, consequent, confidence, support, lift)`` with one consequent each."""
    return mine(baskets, min_support, min_confidence, items, num_partitions).rules


def maximal_itemsets(itemsets: DataFrame) -> DataFrame:
    """Frequent itemsets with no frequent strict superset.

    By downward closure, ``X`` has a frequent superset iff it has one of size
    ``|X| + 1``.  Every itemset of size ``k + 1`` therefore marks its ``k + 1``
    one-smaller subsets as covered -- a linear number of rows, no pairs -- and an
    anti-join keeps the uncovered ones.
    """
    with_idx = itemsets.where(F.col("size") >= 2).select(
        "items", F.posexplode("items").alias("drop_pos", "_item")
    )
    covered = with_idx.select(
        F.array_sort(
            F.filter("items", lambda x, i: i != F.col("drop_pos"))
        ).alias("items")
    ).distinct()
    return itemsets.join(covered, "items", "left_anti")


def ranked_rules(rules: DataFrame) -> DataFrame:
    """Every rule with a 1-based ``rank``: confidence desc, antecedent asc, consequent asc."""
    slim = rules.select("antecedent", "consequent", "confidence")
    return ranked_all(slim, [F.desc("confidence"), F.asc("antecedent"), F.asc("consequent")])


def named_rules(rules: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Rules with each code replaced by its dictionary description, codes kept.

    Rule items are exploded with their positions, left-joined to the dictionary (codes
    missing from it are named by themselves) and regrouped by rule key, so each rule
    yields exactly one row.  Rules are few; AQE turns the join into a broadcast of
    whichever side its runtime statistics show to be small.
    """
    rule = ["antecedent", "consequent", "confidence"]
    items = rules.select(*rule, F.posexplode(F.concat("antecedent", F.array("consequent"))).alias("pos", "code"))
    named = items.join(dictionary.withColumnRenamed("stock_code", "code"), "code", "left").select(
        *rule, "pos", F.coalesce("description", "code").alias("name")
    )
    regrouped = named.groupBy(rule).agg(F.array_sort(F.collect_list(F.struct("pos", "name"))).alias("_names"))
    names = F.transform("_names", lambda s: s.getField("name"))
    return regrouped.select(
        "antecedent",
        "consequent",
        F.slice(names, 1, F.size(names) - 1).alias("antecedent_names"),
        F.element_at(names, -1).alias("consequent_name"),
        "confidence",
    )


def rule_item_codes(rules: DataFrame) -> DataFrame:
    """The distinct codes that occur in any rule, as ``stock_code``."""
    return rules.select(
        F.explode(F.concat("antecedent", F.array("consequent"))).alias("stock_code")
    ).distinct()


def formatted_itemsets(itemsets: DataFrame) -> DataFrame:
    """``(items, line)`` with ``line`` = ``[a,b], freq``."""
    return itemsets.select("items", format_itemset(F.col("items"), F.col("freq")).alias("line"))


def formatted_rules(named: DataFrame) -> DataFrame:
    """``(antecedent, consequent, line)`` with ``line`` = ``[names] => [name], confidence``."""
    return named.select(
        "antecedent",
        "consequent",
        format_rule(F.col("antecedent_names"), F.col("consequent_name"), F.col("confidence")).alias("line"),
    )


def text_transactions(lines: DataFrame, line: str = "line") -> DataFrame:
    """``(line_no, items)``: distinct non-empty space-separated tokens, sorted."""
    return lines.select("line_no", distinct_items(F.col(line), " ").alias("items"))


# Equivalent SQL (DuckDB dialect), used by the tests, over a view named ``basket_text``.
TEXT_TRANSACTIONS_SQL = """
SELECT line_no, list_sort(list_distinct(list_filter(string_split(line, ' '), lambda t: t <> ''))) AS items
FROM basket_text
"""
