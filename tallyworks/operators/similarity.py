"""Pairs that are nearly equal: customers by what they buy, descriptions by how they are spelt.

Nearly all customers share some item with each other, so their sets are compared directly, part by
part.  Descriptions first meet in something that similar ones must share, and only those are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.plans.storage import Workspace

SIMILAR_SHARE = Fraction(3, 10)
LEAST_ITEMS = 5
MOST_EDITS = 2
# Two parts are compared by one task, so these bound its memory.
SETS_IN_PART = 16_000
ITEMS_IN_PART = 1_000_000
LEAST_PARTS = 8
PAIRS_IN_BATCH = 100_000


def _comparison(share: Fraction) -> Callable[[tuple[pa.Scalar, ...], Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that finds the similar sets between two parts, or within one if both are the same."""

    def compare(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = pa.Table.from_batches(batches).sort_by("part").combine_chunks()
        owners, items = (sets[name].chunk(0) for name in ("owner", "items"))
        sizes = items.value_lengths().to_numpy().astype("int64")
        codes = items.flatten().dictionary_encode().indices.to_numpy()
        ends = np.cumsum(sizes)
        # The sets of one part are looked up among those of the other, which are listed by item.
        one, two = (part.as_py() for part in key)
        within = one == two
        split = int(np.searchsorted(sets["part"].to_numpy(), two))
        if split == len(sizes):
            return
        listed = codes[ends[split] - sizes[split] :]
        holders = np.repeat(np.arange(len(sizes) - split), sizes[split:])[np.argsort(listed, kind="stable")]
        holders = np.split(holders, np.cumsum(np.bincount(listed, minlength=codes.max() + 1))[:-1])
        others = sizes[split:]

        found, waiting = [], 0
        for x in range(len(sizes) if within else split):
            size = int(sizes[x])
            common = np.bincount(np.concatenate([holders[code] for code in codes[ends[x] - size : ends[x]]]), minlength=len(others))
            # The larger set alone needs ``share`` of its items in common; few sets get past this.
            near = np.flatnonzero(common >= -(-size * share.numerator // share.denominator))
            near = near[near > x] if within else near
            either = size + others[near] - common[near]
            similar = common[near] * share.denominator >= either * share.numerator
            near, either = near[similar], either[similar]
            if len(near):
                found.append((np.full(len(near), x), near + split, common[near], either))
                waiting += len(near)
            if waiting >= PAIRS_IN_BATCH:
                yield _pairs(owners, found)
                found, waiting = [], 0
        if found:
            yield _pairs(owners, found)

    return compare


def _pairs(owners: pa.Array, found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    x, y, common, either = (np.concatenate(column) for column in zip(*found))
    columns = [owners.take(pa.array(x)), owners.take(pa.array(y)), pa.array(common), pa.array(either)]
    return pa.RecordBatch.from_arrays(columns, ["x", "y", "common", "either"])


def similar_sets(
    members: DataFrame, owner: str, item: str, share: Fraction = SIMILAR_SHARE, least_items: int = LEAST_ITEMS
) -> DataFrame:
    """``(a, b, common, either)``: owners whose common items are at least ``share`` of the items of either.

    The sets are dealt into parts of bounded size, and every two parts meet in one task, which counts
    the common items of their sets.  The only pairs that leave it are similar ones.
    """
    tables = Workspace(members.sparkSession, "similar-sets")
    pairs = members.select(F.col(owner).alias("owner"), F.col(item).alias("item")).dropna().distinct()
    sets = pairs.groupBy("owner").agg(F.collect_list("item").alias("items")).where(F.size("items") >= least_items)
    sets = tables.keep(sets, "sets")

    known = sets.agg(F.count("*").alias("sets"), F.coalesce(F.sum(F.size("items")), F.lit(0)).alias("items")).first()
    parts = max(LEAST_PARTS, -(-known["sets"] // SETS_IN_PART), -(-known["items"] // ITEMS_IN_PART))
    other = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("other")
    dealt = sets.withColumn("part", F.pmod(F.xxhash64("owner"), F.lit(parts)).cast("int")).select("*", other)
    meeting = dealt.groupBy(F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"))
    owner_type = sets.schema["owner"].dataType.simpleString()
    similar = meeting.applyInArrow(_comparison(share), f"x {owner_type}, y {owner_type}, common long, either long")
    return similar.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), "common", "either")


def similar_customers(sales: DataFrame) -> DataFrame:
    """``(customer_a, customer_b, common_items, similarity)`` of customers who buy largely the same items."""
    found = similar_sets(sales, "customer_id", "stock_code")
    return found.select(
        F.col("a").alias("customer_a"),
        F.col("b").alias("customer_b"),
        F.col("common").alias("common_items"),
        (F.col("common") / F.col("either")).alias("similarity"),
    )


def plain_spelling(text: Column) -> Column:
    """Text as it is compared: ASCII letters in lower case, and blanks only single and within."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.trim(F.regexp_replace(text, " +", " ")), letters, letters.lower())


def near_texts(texts: DataFrame, edits: int = MOST_EDITS) -> DataFrame:
    """``(a, b, edits)``: different values of ``texts.text`` that at most ``edits`` changes turn into each other.

    A text is cut into one part more than there may be changes, so one part is left
    untouched in any text that near, and at most ``edits`` characters away from its place.
    Texts meet in such parts.
    """
    parts = edits + 1
    known = texts.select("text", F.char_length("text").alias("size"))

    def cut(part: Column, size: Column) -> Column:
        return F.floor(part * size / parts).cast("int")

    part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    begin, end = cut(F.col("part"), F.col("size")), cut(F.col("part") + 1, F.col("size"))
    indexed = known.select("text", "size", part).select(
        F.col("text").alias("a"), "size", "part", F.substring("text", begin + 1, end - begin).alias("piece")
    )
    # The other text is as long or longer, and its piece may have moved.
    sizes = F.explode(F.sequence(F.greatest(F.col("own") - edits, F.lit(0)), F.col("own"))).alias("size")
    probes = known.withColumnRenamed("size", "own").select("text", "own", sizes).select("*", part)
    probes = probes.select("*", F.explode(F.sequence(F.lit(-edits), F.lit(edits))).alias("moved"))
    place = begin + F.col("moved")
    probes = probes.where((place >= 0) & (place + end - begin <= F.col("own"))).select(
        F.col("text").alias("b"), "size", "part", F.substring("text", place + 1, end - begin).alias("piece")
    )
    met = indexed.join(probes.distinct(), ["size", "part", "piece"]).where("a <> b")
    pairs = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return pairs.withColumn("edits", F.levenshtein("a", "b", edits)).where("edits >= 0")


def description_variants(retail: DataFrame) -> DataFrame:
    """``(usual, variant, edits, usual_lines, variant_lines)``: descriptions that are probably one and the same."""
    tables = Workspace(retail.sparkSession, "description-variants")
    used = retail.where("description IS NOT NULL").groupBy("description").agg(F.count("*").alias("lines"))
    used = tables.keep(used.withColumn("plain", plain_spelling(F.col("description"))), "descriptions")
    spellings = used.select(F.col("plain").alias("text")).distinct()
    near = near_texts(spellings).unionByName(spellings.select(F.col("text").alias("a"), F.col("text").alias("b"), F.lit(0).alias("edits")))

    entry = F.struct((-F.col("lines")).alias("rank"), "description", "lines")
    one, other = (used.select(F.col("plain").alias(side), entry.alias(f"of_{side}")) for side in ("a", "b"))
    pairs = near.join(one, "a").join(other, "b").where("a <> b OR of_a < of_b")
    usual, variant = F.least("of_a", "of_b"), F.greatest("of_a", "of_b")
    return pairs.select(
        usual["description"].alias("usual"),
        variant["description"].alias("variant"),
        "edits",
        usual["lines"].alias("usual_lines"),
        variant["lines"].alias("variant_lines"),
    )


# Equivalent SQL (DuckDB dialect), used by the tests; ``ingested`` holds the valid retail lines.
SIMILAR_CUSTOMERS_SQL = """
WITH owned AS (SELECT customer_id, list(DISTINCT stock_code) AS items FROM ingested
               WHERE customer_id IS NOT NULL AND NOT is_cancellation GROUP BY 1 HAVING count(DISTINCT stock_code) >= 5),
     pairs AS (SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, len(list_intersect(a.items, b.items)) AS common_items,
                      len(a.items) + len(b.items) AS both_sizes
               FROM owned a JOIN owned b ON a.customer_id < b.customer_id)
SELECT customer_a, customer_b, common_items, common_items / (both_sizes - common_items) AS similarity
FROM pairs WHERE 10 * common_items >= 3 * (both_sizes - common_items)
"""

# The distance counts bytes here, so this holds for descriptions in ASCII.
DESCRIPTION_VARIANTS_SQL = """
WITH used AS (SELECT description, count(*) AS lines,
                     translate(trim(regexp_replace(description, ' +', ' ', 'g'), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain
              FROM retail_lines WHERE description IS NOT NULL GROUP BY 1)
SELECT a.description AS usual, b.description AS variant, CAST(levenshtein(a.plain, b.plain) AS INTEGER) AS edits,
       a.lines AS usual_lines, b.lines AS variant_lines
FROM used a JOIN used b ON abs(length(a.plain) - length(b.plain)) <= 2
 AND (a.lines > b.lines OR (a.lines = b.lines AND a.description < b.description))
WHERE levenshtein(a.plain, b.plain) <= 2
"""
