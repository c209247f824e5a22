"""Corpus-wide line deduplication over levelled, sorted runs of line hashes.

Documents are taken in batches, from the largest ids down.  A batch counts its line keys,
merge-anti-joins them with the runs written so far, to leave out keys that are already
known to be common, and adds the rest as a sorted run of its own.  When a level holds
enough runs, they are compacted into one run of the next level.

A line's key is the line without ASCII white space at its ends and with A-Z in lower case.
Keys of ``min_chars`` characters or more that occur in ``min_docs`` documents or more lose
all their lines, except in the document with the largest id that holds them.

Only DataFrame operations are used.  A key that a large share of all lines has is counted
before it is shuffled.  NULL and empty texts are one empty line.  A NULL ``doc_id`` counts
as the smallest id; rows that repeat an id count as one document, and each of them loses
or keeps its own lines.  An empty table stays empty.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.common import text_key
from tallyworks.plans.storage import Workspace

MIN_CHARS = 20
MIN_DOCS = 3
BATCHES = 4
RUNS_PER_LEVEL = 2

WHITE_SPACE = " \t\n\v\f\r"
SMALLEST_ID = -(1 << 63)
KEY = ["a", "b"]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _lower_ascii(text: Column) -> Column:
    """A-Z in lower case; other letters stay as they are."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def line_keys(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``id, text_key, position, a, b``: the 128-bit key of every line that is long enough."""
    line = F.btrim("line", F.lit(WHITE_SPACE))
    return (
        docs.select(
            F.coalesce("doc_id", F.lit(SMALLEST_ID)).alias("id"),
            text_key(F.col("text")).alias("text_key"),
            F.posexplode(_lines(_lower_ascii(F.col("text")))).alias("position", "line"),
        )
        .withColumn("line", line)
        .where(F.char_length("line") >= min_chars)
        .select("id", "text_key", "position", F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"))
    )


class LineRuns:
    """Sorted runs of ``a, b, n_docs, keeper`` (the largest id with that line), by level."""

    def __init__(self, tables: Workspace, min_docs: int, runs_per_level: int):
        self.tables, self.min_docs, self.runs_per_level = tables, min_docs, runs_per_level
        self.levels: list[list[DataFrame]] = []
        self.written = 0

    def merged(self) -> DataFrame | None:
        """All runs as one, or None before the first."""
        return self._merge([run for level in self.levels for run in level])

    @staticmethod
    def _merge(runs: list[DataFrame]) -> DataFrame | None:
        if len(runs) < 2:
            return runs[0] if runs else None
        union = runs[0]
        for run in runs[1:]:
            union = union.unionByName(run)
        return union.groupBy(KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper"))

    def add(self, keys: DataFrame) -> None:
        """Add a batch of line keys; its ids are all smaller than those of earlier batches."""
        own = keys.groupBy(KEY).agg(F.countDistinct("id").alias("n_docs"), F.max("id").alias("keeper"))
        if known := self.merged():
            own = own.join(known.where(F.col("n_docs") >= self.min_docs).hint("merge"), KEY, "left_anti")
        self._put(own, 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(self.tables.keep(run.sortWithinPartitions(KEY), f"run-{self.written}"))
        self.written += 1
        if len(self.levels[level]) == self.runs_per_level:
            full, self.levels[level] = self.levels[level], []
            self._put(self._merge(full), level + 1)


def dedup_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
    batches: int = BATCHES,
    runs_per_level: int = RUNS_PER_LEVEL,
) -> DataFrame:
    """``docs`` with common lines dropped from ``text``, and ``n_lines`` and ``n_dropped``.

    ``n_lines`` counts the lines before any was dropped.  Existing columns of these two
    names are replaced.
    """
    tables = Workspace(docs.sparkSession, "line-dedup")
    shares = [i / batches for i in range(1, batches)]
    bounds = docs.agg(F.percentile_approx("doc_id", shares)).first()[0] or []
    batch = sum((F.when(F.col("id") < bound, 1).otherwise(0) for bound in bounds), F.lit(0))
    keys = tables.keep(line_keys(docs, min_chars).withColumn("batch", batch), "keys", ["batch"])

    runs = LineRuns(tables, min_docs, runs_per_level)
    for number in range(batches):
        runs.add(keys.where(F.col("batch") == number))
    common = tables.keep(runs.merged().where(F.col("n_docs") >= min_docs), "common")

    dropped = (
        keys.join(common, KEY)
        .where(F.col("id") < F.col("keeper"))
        .groupBy("id", "text_key")
        .agg(F.array_sort(F.collect_set("position")).alias("dropped"))
    )
    # The documents' own columns travel as one, apart from the names used here.
    named = docs.select(
        F.struct("*").alias("row"),
        F.coalesce("doc_id", F.lit(SMALLEST_ID)).alias("id"),
        text_key(F.col("text")).alias("text_key"),
        F.col("text"),
    )
    lines, gone = F.col("lines"), F.col("dropped")

    def stretch(i: Column) -> Column:
        """The lines between one dropped line and the next."""
        first = F.coalesce(F.get(gone, i - 1) + 1, F.lit(0))
        return F.slice(lines, first + 1, F.coalesce(F.get(gone, i), F.size(lines)) - first)

    kept = F.flatten(F.transform(F.sequence(F.lit(0), F.size(gone)), stretch))
    text = F.when(gone.isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    counts = {"n_lines": F.size(lines), "n_dropped": F.coalesce(F.size(gone), F.lit(0))}
    return (
        named.join(dropped, ["id", "text_key"], "left")
        .withColumn("lines", _lines(F.col("text")))
        .select(
            *[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c not in counts],
            *[n.cast("long").alias(name) for name, n in counts.items()],
        )
    )
