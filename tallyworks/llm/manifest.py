"""A Merkle manifest: one root digest vouches for a whole table, and each row can prove that it belongs.

Rows are leaves, in groups (languages, say) and in ascending order of their ids.  Every
``FANOUT`` neighbours are hashed into one node, level by level, until one node of the group
remains.  These subroots, in the order of their groups, give the root in the same way.

Leaves get their places from a rank index, not by sorting rows.  The ids of a group are merged
into a bitmap of 64-bit words, of which only those with an id are stored, beside a directory of
the number of ids before each word.  The place of an id is that number plus the bits below it.
Nodes then meet in arrays with one slot for each place of a run.  No task holds more than one
stretch of the directory or one run, however large a group is.

Defined results: rows without a group form one of their own, ahead of the others, and rows without
an id come first in their group.  Exact repeats of a row share one leaf.  If different rows of
a group have the same id, the manifest holds the one with the smallest digest; the others
get its proof, which fails for them.  An empty table has no root and gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.ranking import ranked_all
from tallyworks.plans.storage import Workspace

FANOUT = 8
# Bits of a directory key that are summed within one task.
STRETCH_BITS = 12

PROOF = "array<struct<left: string, right: string>>"


def hashed(*inputs: Column) -> Column:
    """SHA-256 of the inputs (text) one after another, in lowercase hex."""
    return F.sha2(F.concat(*inputs), 256)


def row_digest(*values: Column) -> Column:
    """The digest of a row: each value with its length in bytes, ``-`` for a missing one."""
    texts = [value.cast("string") for value in values]
    return hashed(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings in its proof."""
    return F.aggregate(proof, leaf, lambda node, step: hashed(step["left"], node, step["right"]))


def siblings_digest(proof: Column) -> Column:
    """One digest of all siblings of a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _counts_before(counts: DataFrame, low: int, high: int) -> DataFrame:
    """``group, key, before``: the sum of ``n`` over the smaller keys of each group.

    ``low`` and ``high`` bound the keys.  Where they lie far apart, keys are summed within
    stretches, and the stretches likewise.
    """
    wide = high - low >= 1 << STRETCH_BITS
    counts = counts.withColumn("stretch", F.shiftright("key", STRETCH_BITS) if wide else F.lit(0))
    earlier = Window.partitionBy("group", "stretch").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    within = counts.select("group", "stretch", "key", before.alias("before"))
    if not wide:
        return within.drop("stretch")
    stretches = counts.groupBy("group", F.col("stretch").alias("key")).agg(F.sum("n").alias("n"))
    starts = _counts_before(stretches, low >> STRETCH_BITS, high >> STRETCH_BITS)
    starts = starts.select("group", F.col("key").alias("stretch"), F.col("before").alias("start"))
    return within.join(starts, ["group", "stretch"]).select("group", "key", (F.col("start") + F.col("before")).alias("before"))


def _rank_index(ids: DataFrame, tables: Workspace) -> tuple[DataFrame, int]:
    """The bitmap of each group's ids with its directory, and the size of the largest group.

    One row for each stored word: ``group, key, bits, before, n`` (ids in the whole group).
    """
    word = F.shiftright("id", 6)
    words = ids.groupBy("group", word.alias("key")).agg(F.bit_or(F.expr("shiftleft(1L, int(id & 63))")).alias("bits"))
    words = tables.keep(words.withColumn("n", F.bit_count("bits").cast("long")), "bitmap")
    sizes = tables.keep(words.groupBy("group").agg(F.sum("n").alias("n")), "sizes")
    low, high, most = words.agg(F.min("key"), F.max("key")).first() + sizes.agg(F.max("n")).first()
    if most is None:
        low, high, most = 0, 0, 0
    before = _counts_before(words.select("group", "key", "n"), low, high)
    return words.drop("n").join(before, ["group", "key"]).join(sizes, "group"), most


def _levels(nodes: DataFrame, most: int, tables: Workspace, name: str) -> list[DataFrame]:
    """The runs of each level, from the nodes up: ``group, place, slots, n, digest``.

    ``nodes`` are ``group, place, digest`` and ``n``, the number of nodes in the group;
    ``most`` is the largest such number.  A group that is down to one node keeps it.
    """
    levels: list[DataFrame] = []
    while not levels or most > 1:
        slots = [F.min(F.when(F.col("place") % FANOUT == slot, F.col("digest"))).alias(f"slot{slot}") for slot in range(FANOUT)]
        runs = nodes.groupBy("group", "n", F.floor(F.col("place") / FANOUT).alias("run")).agg(*slots)
        runs = runs.select("group", F.col("run").alias("place"), "n", F.array_compact(F.array(*[f"slot{s}" for s in range(FANOUT)])).alias("slots"))
        digest = F.when(F.col("n") > 1, F.sha2(F.array_join("slots", ""), 256)).otherwise(F.col("slots")[0])
        levels.append(tables.keep(runs.withColumn("digest", digest), f"{name}-{len(levels)}"))
        nodes = levels[-1].select("group", "place", "digest", F.ceil(F.col("n") / FANOUT).alias("n"))
        most = -(-most // FANOUT)
    return levels


def _longer_proof(slot: Column) -> Column:
    """The proof of the node in a slot (from 0) of a run: its siblings, then the proof of the run."""
    left, right = F.slice("slots", F.lit(1), slot), F.slice("slots", slot + 2, F.lit(FANOUT))
    step = F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))
    return F.when(F.col("n") > 1, F.concat(F.array(step), "proof")).otherwise(F.col("proof"))


def _proved_runs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest runs with ``subroot``, ``root`` and ``proof``, handed down from ``tops`` (one row a group)."""
    runs = levels[-1].join(tops, "group")
    for below in reversed(levels[:-1]):
        told = runs.select("*", F.posexplode("slots").alias("slot", "_node")).select(
            "group", (F.col("place") * FANOUT + F.col("slot")).alias("place"), "subroot", "root", _longer_proof(F.col("slot")).alias("proof")
        )
        runs = below.join(told, ["group", "place"])
    return runs


def _prove_groups(subroots: DataFrame, tables: Workspace) -> DataFrame:
    """``group, subroot, root, proof`` of each group's subroot (``group, digest``)."""
    ranked = tables.keep(ranked_all(subroots, [F.asc("group")]), "groups")
    count = ranked.count()
    nodes = ranked.select(F.lit("").alias("group"), (F.col("rank") - 1).alias("place"), "digest", F.lit(count).cast("long").alias("n"))
    levels = _levels(nodes, count, tables, "group-level")
    no_steps = F.array().cast(PROOF)
    top = levels[-1].select("group", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), no_steps.alias("proof"))
    proved = _proved_runs(levels, top).withColumn("run", F.col("place"))
    slot = (F.col("rank") - 1) % FANOUT
    return (
        ranked.select("rank", F.col("group").alias("name"), F.floor((F.col("rank") - 1) / FANOUT).alias("run"), F.col("digest").alias("top"))
        .join(proved, "run")
        .select(F.col("name").alias("group"), F.col("top").alias("subroot"), "root", _longer_proof(slot.cast("int")).alias("proof"))
    )


def prove(rows: DataFrame, leaf: str = "leaf", row_id: str = "doc_id", group: str = "lang") -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof`` in a struct column ``manifest``.

    ``rows`` have their digest in the column ``leaf`` (see :func:`row_digest`).  A proof lists the
    siblings to the left and right of the row's node on each level up to the root.
    """
    tables = Workspace(rows.sparkSession, "manifest")
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    number = F.coalesce(F.col(row_id).cast("long"), F.lit(-(1 << 63)))
    leaves = rows.select(F.struct("*").alias("row"), name.alias("group"), number.alias("id"), F.col(leaf).alias("digest"))
    leaves = tables.keep(leaves, "leaves")

    index, most = _rank_index(leaves.select("group", "id"), tables)
    below = F.expr("bit_count(bits & ~shiftleft(-1L, int(id & 63)))")
    placed = leaves.withColumn("key", F.shiftright("id", 6)).join(index, ["group", "key"])
    placed = tables.keep(placed.select("group", "row", "digest", "n", (F.col("before") + below).alias("place")), "placed")

    levels = _levels(placed.drop("row"), most, tables, "level")
    runs = _proved_runs(levels, _prove_groups(levels[-1].select("group", "digest"), tables))
    slot = (F.col("leaf_place") % FANOUT).cast("int")
    proved = (
        placed.select("group", "row", F.col("place").alias("leaf_place"), F.floor(F.col("place") / FANOUT).alias("place"))
        .join(runs, ["group", "place"])
        .select("row", F.struct("subroot", "root", _longer_proof(slot).alias("proof")).alias("manifest"))
    )
    kept = [F.col("row")[column].alias(column) for column in rows.columns if column != "manifest"]
    return proved.select(*kept, "manifest")
