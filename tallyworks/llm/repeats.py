"""Removal of long byte strings that occur more than once in the whole corpus.

Every byte covered by a string of ``REPEAT`` bytes that also starts anywhere else, in the
same text or another, is removed.  The steps:

1. Each text is cut into segments: neighbouring starts whose strings have the same anchor, the
   smallest hash of any ``ANCHOR`` bytes inside.  Equal strings have equal anchors, so they
   meet in the segments of one anchor.
2. Segments are counted.  All strings of a segment with copies recur; an anchor with one
   segment has none that do, unless the anchor itself recurs in the text.
3. The different segments of each other anchor are gathered and indexed together: a
   run-length compressed Burrows-Wheeler transform tells how far each start recurs.
   Anchors with more than ``GROUP_BYTES`` of different segments don't fit one index; each
   string of theirs is counted by its hash instead, so a hot passage is spread over tasks.
4. What recurs is joined back to the texts and cut out.

Counts are combined before each shuffle, and texts are shuffled by document, never by source
or passage.  NULL texts count as empty.  Rows that repeat a text are texts of their own, so
both lose what they share.  An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.common import id_text, text_key, utf8
from tallyworks.llm.run_index import recurring
from tallyworks.plans.storage import Workspace

REPEAT = 400
# Bytes of an anchor, a power of two.
ANCHOR = 64
# Different segments of one anchor that are indexed together, and bytes in one index.
GROUP_BYTES = 1 << 20
INDEX_BYTES = 1 << 21
# Starts of a text that are hashed at a time.
BLOCK = 1 << 18

BYTE_HASHES = np.random.default_rng(11).integers(1, 1 << 64, 256, np.uint64)
HASH_BASE = 0x9E3779B97F4A7C15

ROW = ["id", "ta", "tb"]
SEGMENT = "start long, starts long, anchor long, a long, b long"


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[: len(values) - (width - span)], values[width - span :])


def anchor_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each position on."""
    hashes, power, width = BYTE_HASHES[text], HASH_BASE, 1
    while width < ANCHOR:
        hashes = hashes[:-width] * np.uint64(power) + hashes[width:]
        power, width = power * power % (1 << 64), 2 * width
    return hashes


def segments(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First start, number of starts, and anchor of each segment; and whether its anchor may recur in it."""
    firsts, counts, anchors, again = [], [], [], []
    whole, width = np.frombuffer(text, np.uint8), REPEAT - ANCHOR + 1
    for first in range(0, len(text) - REPEAT + 1, BLOCK):
        hashes = anchor_hashes(whole[first : first + BLOCK + REPEAT - 1])
        least = _sliding(hashes, width, np.minimum)
        edges = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        padding = np.zeros(width - 1, np.uint64)
        # A position is an anchor if it holds the minimum of any string around it.
        places = hashes == _sliding(np.concatenate([padding, least, padding]), width, np.maximum)
        values, times = np.unique(hashes[places], return_counts=True)
        firsts.append(first + edges)
        counts.append(np.diff(np.append(edges, len(least))))
        anchors.append(least[edges])
        again.append(np.isin(least[edges], values[times > 1]))
    return tuple(map(np.concatenate, (firsts, counts, anchors, again)))


def digests(strings: list[bytes]) -> np.ndarray:
    """128-bit hashes as two columns of longs."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, strings)), "<i8").reshape(-1, 2)


def _find_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch = batch[batch.text.map(len) >= REPEAT]
        if batch.empty:
            continue
        found, hashed = [segments(text) for text in batch.text], []
        for text, (start, starts, _, _) in zip(batch.text, found):
            hashed.append(digests([text[s : s + n + REPEAT - 1] for s, n in zip(start.tolist(), starts.tolist())]))
        start, starts, anchor, again = map(np.concatenate, zip(*found))
        rows = batch[ROW].loc[np.repeat(batch.index, [len(first) for first, *_ in found])].reset_index(drop=True)
        a, b = np.concatenate(hashed).T
        yield rows.assign(start=start, starts=starts, anchor=anchor.view(np.int64), a=a, b=b, again=again)


def _index_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Marks of the segments of one partition, which come anchor by anchor."""

    def marks(held: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(held, ignore_index=True)
        found = recurring(rows.text.tolist(), REPEAT)
        rows = rows.loc[np.repeat(rows.index, [len(f) for f in found]), [*ROW, "start"]]
        rows["start"] += np.concatenate(found)
        return spans(rows)

    held, size, last = [], 0, None
    for batch in batches:
        for anchor, group in batch.groupby("anchor", sort=False):
            if anchor != last and size >= INDEX_BYTES:
                yield marks(held)
                held, size = [], 0
            held.append(group)
            size, last = size + group.text.map(len).sum(), anchor
    if held:
        yield marks(held)


def spans(starts: pd.DataFrame) -> pd.DataFrame:
    """Neighbouring starts (in order) of one segment, by index label, as ``start`` and ``end`` of the bytes they cover."""
    follows = (np.diff(starts.start.to_numpy()) == 1) & (np.diff(starts.index.to_numpy()) == 0)
    new = np.append(True, ~follows)[: len(starts)]
    first, last = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(starts)) - 1
    out = starts.iloc[first].copy()
    out["end"] = starts.start.to_numpy()[last[: len(first)]] + REPEAT
    return out


def _hash_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every string of the segments by its hash."""
    for batch in batches:
        for row in batch.itertuples():
            for first in range(0, len(row.text) - REPEAT + 1, BLOCK):
                last = min(first + BLOCK, len(row.text) - REPEAT + 1)
                hashed = digests([row.text[s : s + REPEAT] for s in range(first, last)])
                start = row.start + np.arange(first, last)
                yield pd.DataFrame(
                    {"id": row.id, "ta": row.ta, "tb": row.tb, "start": start, "a": hashed[:, 0], "b": hashed[:, 1]}
                )


def cut(text: bytes, marked: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without the marked stretches, and the number of stretches after merging."""
    kept, end, runs = [], 0, 0
    for start, stop in sorted(marked):
        if start > end or not runs:
            kept.append(text[end:start])
            runs += 1
        end = max(end, stop)
    return b"".join(kept) + text[end:], runs


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [
            cut(text, [] if marked is None else [(m["start"], m["end"]) for m in marked])
            for text, marked in zip(batch.text, batch.marked)
        ]
        yield pd.DataFrame(
            {
                "doc_id": batch.doc_id,
                "n_bytes": batch.text.map(len),
                "n_spans": [runs for _, runs in found],
                "kept": [kept for kept, _ in found],
            }
        )


def marked_spans(texts: DataFrame, tables: Workspace) -> DataFrame:
    """``id, ta, tb, start, end`` of the stretches of ``texts`` (``id, ta, tb, text``) that recur."""
    rows = "id long, ta long, tb long, "
    cuts = tables.keep(texts.mapInPandas(_find_segments, f"{rows}{SEGMENT}, again boolean"), "segments")

    place = F.struct(*ROW, "start", "starts")
    kinds = cuts.groupBy("anchor", "a", "b").agg(
        F.count("*").alias("copies"), F.min(place).alias("place"), F.max("again").alias("again")
    )
    kinds = tables.keep(kinds, "kinds")
    anchors = (
        kinds.groupBy("anchor")
        .agg(F.count("*").alias("kinds"), F.max("again").alias("again"), F.sum(F.col("place.starts") + REPEAT).alias("size"))
        .where("kinds > 1 or again")
        .select("anchor", (F.col("size") > GROUP_BYTES).alias("hot"))
    )
    copied = cuts.join(kinds.where("copies > 1").select("anchor", "a", "b"), ["anchor", "a", "b"], "left_semi")
    found = copied.select(*ROW, "start", (F.col("start") + F.col("starts") + (REPEAT - 1)).alias("end"))

    wanted = kinds.join(anchors, "anchor").select("place.*", "anchor", "hot")
    by_text = wanted.groupBy(ROW).agg(F.collect_list(F.struct("start", "starts", "anchor", "hot")).alias("segments"))
    # Rows that repeat both id and text bring a segment twice; all its strings recur anyway.
    gathered = (
        by_text.join(texts, ROW)
        .select(*ROW, F.inline("segments"), "text")
        .select(*ROW, "start", "anchor", "hot", F.expr(f"substring(text, start + 1, starts + {REPEAT - 1})").alias("text"))
    )
    gathered = tables.keep(gathered, "gathered", ["hot"])
    parts = gathered.where("not hot").drop("hot").repartition("anchor").sortWithinPartitions("anchor")
    indexed = parts.mapInPandas(_index_segments, f"{rows}start long, end long")

    strings = gathered.where("hot").select(*ROW, "start", "text").mapInPandas(
        _hash_strings, f"{rows}start long, a long, b long"
    )
    strings = tables.keep(strings, "strings")
    # As a table of its own, so that Spark can split the join where one string has many rows.
    repeated = strings.groupBy("a", "b").agg(F.count("*").alias("n")).where("n > 1").select("a", "b")
    repeated = tables.keep(repeated, "repeated")
    counted = strings.join(repeated, ["a", "b"], "left_semi").select(*ROW, "start", (F.col("start") + REPEAT).alias("end"))
    return found.unionByName(indexed).unionByName(counted)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_spans, kept`` of every document.

    ``kept`` holds the remaining bytes: a cut may fall inside a character.  ``n_spans``
    counts the stretches that were removed.
    """
    tables = Workspace(docs.sparkSession, "repeats")
    key = text_key(F.col("text"))
    texts = docs.select(
        id_text(F.col("doc_id")).alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"),
        key["a"].alias("ta"),
        key["b"].alias("tb"),
        utf8(F.col("text")).alias("text"),
    )
    marks = marked_spans(texts.drop("doc_id"), tables)
    by_text = marks.groupBy(ROW).agg(F.collect_set(F.struct("start", "end")).alias("marked"))
    joined = texts.join(by_text, ROW, "left").select("doc_id", "text", "marked")
    kept = joined.mapInPandas(_remove, "doc_id string, n_bytes long, n_spans long, kept binary")
    return kept.withColumn("doc_id", F.col("doc_id").cast("long"))
