"""Removal of passages that were told before, anywhere in the corpus.

A window is ``WINDOW`` consecutive words of one text.  Each word covered by a window whose words also
start earlier (in a text with a smaller id, or further ahead in the same text) is removed, so the
first copy of a passage stays.  The steps:

1. Neighbouring windows that share an anchor, the smallest hash of any ``ANCHOR`` words inside,
   form a segment.  Equal windows have equal anchors, so they meet in the segments of one anchor.
2. Segments whose anchor occurs once have nothing in common with others and are left out.
   Of identical segments only the first goes on; a task settles those among its own texts before
   anything is shuffled, so a passage of a third of all texts doesn't end up in one place.
3. The segments of an anchor are brought together in one shard.  Each shard builds a compressed
   FM-index (:mod:`tallyworks.llm.word_index`) and streams its texts through it.  The matches that reach
   ``WINDOW`` words tell where each window starts first.
4. Anchors with more than ``SHARD_WORDS`` words in different segments don't fit one index.  Their windows
   are spread over tasks by their hashes, and the first of each is found by aggregation.
5. The matched stretches are joined back to all segments and removed where an earlier copy exists.

Words are separated by ASCII whitespace and compared as they are.  NULL texts have no words.
Rows that repeat an id with another text are told apart by a hash of the text, which
also orders them; rows that repeat both are judged as one.  Missing ids come before all others.
An empty table stays empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.llm.common import id_text, utf8
from tallyworks.llm.word_index import WordIndex
from tallyworks.plans.storage import Workspace

WINDOW = 20
ANCHOR = 4
# Words in one index, and the most that one anchor may bring.
SHARD_WORDS = 1 << 19
# Bytes of text that are hashed at a time.
PORTION = 1 << 20

SPACE = re.compile(rb"[\t-\r ]")
IS_WORD = np.array([SPACE.fullmatch(bytes([byte])) is None for byte in range(256)])
BYTE_HASHES = np.random.default_rng(23).integers(1, 1 << 64, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15
PLACE_BITS = np.uint64(24)
PLACE_MASK = np.uint64((1 << 24) - 1)

ROW = ["id", "key"]
SEGMENT = "start int, windows int, at int, size int, anchor long, content long, settled boolean"
STRETCH = "`from` int, `to` int, first struct<id: long, key: int, start: int>"


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spreads hashes evenly over all 64 bits."""
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def hashed_words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, last byte (exclusive) and hash of each word."""
    starts, ends, hashes, first = [], [], [], 0
    while first < len(text):
        gap = SPACE.search(text, first + PORTION)
        last = gap.start() if gap else len(text)
        part = np.frombuffer(text, np.uint8, last - first, first)
        inside = IS_WORD[part]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        start, end = edges[::2], edges[1::2]
        if len(start):
            sizes = end - start
            begins = np.cumsum(sizes) - sizes
            powers = np.full(int(sizes.max()), BASE, np.uint64).cumprod()
            letters = BYTE_HASHES[part[inside]] * powers[np.arange(sizes.sum()) - np.repeat(begins, sizes)]
            starts.append(first + start)
            ends.append(first + end)
            hashes.append(mixed(np.add.reduceat(letters, begins)))
        first = last
    if not hashes:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(starts), np.concatenate(ends), np.concatenate(hashes)


def neighbours(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` neighbouring hashes."""
    span = 1
    while span < width:
        step = min(span, width - span)
        hashes = mixed(hashes[:-step] * np.uint64(BASE) + hashes[step:]) if len(hashes) > step else hashes[:0]
        span += step
    return hashes


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values, span = np.minimum(values[:-step], values[step:]), span + step
    return values


def find_segments(texts: list[bytes]) -> pd.DataFrame:
    """The segments of some texts; ``text`` is the number of the text in the list."""
    starts, ends, hashes = hashed_words(b" ".join(texts))
    bounds = np.searchsorted(starts, np.cumsum([0] + [len(text) + 1 for text in texts]))
    counts = np.maximum(np.diff(bounds) - WINDOW + 1, 0)
    if not counts.sum():
        return pd.DataFrame()
    owner = np.repeat(np.arange(len(texts)), counts)
    window = np.arange(counts.sum()) + np.repeat(bounds[:-1] - np.cumsum(counts) + counts, counts)
    anchors = neighbours(hashes, ANCHOR)
    # The low bits hold the place of an anchor, so that each occurrence begins a new segment.
    marked = anchors & ~PLACE_MASK | np.arange(len(anchors), dtype=np.uint64) & PLACE_MASK
    least = least_of(marked, WINDOW - ANCHOR + 1)[window]
    edges = np.flatnonzero(np.append(True, (np.diff(least) != 0) | (np.diff(owner) != 0)))
    windows = np.diff(np.append(edges, len(window)))
    first, text = window[edges], owner[edges]
    last = first + windows - 1
    places = first + ((least[edges] - first.astype(np.uint64)) & PLACE_MASK).astype(np.int64)
    whole = neighbours(hashes, WINDOW)
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts])[text]
    return pd.DataFrame(
        {
            "text": text,
            "start": (first - bounds[text]).astype(np.int32),
            "windows": windows.astype(np.int32),
            "at": (starts[first] - offsets).astype(np.int32),
            "size": (ends[last + WINDOW - 1] - starts[first]).astype(np.int32),
            "anchor": anchors[places].view(np.int64),
            "content": mixed(whole[first] * np.uint64(BASE) + whole[last]).view(np.int64),
        }
    )


def settle(segments: pd.DataFrame) -> pd.DataFrame:
    """Marks segments that follow an identical one among these; what becomes of them is known already.

    They get a hash of their own as anchor, which spreads them over tasks.
    """
    place, kind = [*ROW, "start"], ["anchor", "content"]
    copies = segments[segments.duplicated(kind, keep=False)].sort_values(place)
    firsts = copies.groupby(kind, sort=False)[place].transform("first")
    later = copies.index[(copies[place] != firsts).any(axis=1)]
    segments["settled"] = False
    segments.loc[later, "settled"] = True
    own = segments.loc[later, "content"].to_numpy() + segments.loc[later, "id"].to_numpy() + later.to_numpy()
    segments.loc[later, "anchor"] = mixed(own.view(np.uint64)).view(np.int64)
    return segments


def _find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def found(held: list[tuple[int, int, bytes]]) -> Iterator[pd.DataFrame]:
        segments = find_segments([text for *_, text in held])
        if len(segments):
            numbers = segments.pop("text").to_numpy()
            ids, keys = np.array([i for i, *_ in held]), np.array([k for _, k, _ in held], np.int32)
            segments.insert(0, "id", ids[numbers])
            segments.insert(1, "key", keys[numbers])
            yield settle(segments)

    for batch in batches:
        held, size = [], 0
        for row in zip(batch.id, batch.key, batch.text):
            held.append(row)
            size += len(row[-1])
            if size >= PORTION:
                yield from found(held)
                held, size = [], 0
        yield from found(held)


def first_places(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Where the windows of each text start first, from an index over all of them.

    Yields text, window, and the text and window that it equals; earlier texts come first.
    """
    starts, _, hashes = hashed_words(b"\n".join(texts))
    bounds = np.searchsorted(starts, np.cumsum([0] + [len(text) + 1 for text in texts]))
    numbers = np.unique(hashes, return_inverse=True)[1] + 1
    ends = bounds[1:] + np.arange(len(texts))
    begins = np.append(0, ends[:-1] + 1)
    for places, firsts in WordIndex(np.insert(numbers, bounds[1:], 0), WINDOW).matches(np.insert(numbers, bounds[1:], 0), begins, ends):
        text, other = np.searchsorted(ends, places), np.searchsorted(ends, firsts)
        yield text, places - begins[text], other, firsts - begins[other]


def matched_stretches(rows: pd.DataFrame) -> pd.DataFrame:
    """Neighbouring windows of a segment that equal neighbouring windows elsewhere, or earlier copies of it."""
    found = pd.DataFrame(np.concatenate([np.stack(part, axis=1) for part in first_places(rows.text.tolist())]), columns=["row", "from", "other", "start"])
    found = found[(found.row != found.other) | (rows.copies.to_numpy()[found.row] > 1)].sort_values(["row", "from"])
    shift = found.start - found["from"]
    new = (found.row.diff() != 0) | (found.other.diff() != 0) | (shift.diff() != 0) | (found["from"].diff() != 1)
    edges = np.flatnonzero(new)
    stretch, last = found.iloc[edges], np.append(edges[1:], len(found))[: len(edges)] - 1
    first = rows.iloc[stretch.other]
    out = rows[["anchor", "content"]].iloc[stretch.row].reset_index(drop=True)
    out["from"], out["to"] = stretch["from"].to_numpy(np.int32), found["from"].to_numpy(np.int32)[last]
    starts = first.start.to_numpy() + stretch.start.to_numpy()
    places = [{"id": i, "key": k, "start": s} for i, k, s in zip(first.id.tolist(), first.key.tolist(), starts.tolist())]
    return out.assign(first=pd.Series(places, dtype=object))


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Indexes the segments of one partition, which come anchor by anchor, in shards of whole anchors."""
    rows = pd.DataFrame()
    for batch in batches:
        rows = pd.concat([rows, batch], ignore_index=True)
        if rows.windows.sum() + WINDOW * len(rows) >= SHARD_WORDS:
            cut = int((rows.anchor == rows.anchor.iloc[-1]).argmax())
            if cut:
                yield matched_stretches(rows.iloc[:cut])
                rows = rows.iloc[cut:]
    if len(rows):
        yield matched_stretches(rows.reset_index(drop=True))


def _hash_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every window of the segments by its hash."""
    for rows in batches:
        starts, _, hashes = hashed_words(b"\n".join(rows.text))
        bounds = np.searchsorted(starts, np.cumsum([0] + [len(text) + 1 for text in rows.text])[:-1])
        windows = rows.windows.to_numpy()
        place = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        found = rows[["anchor", "content", *ROW, "start"]].loc[np.repeat(rows.index, windows)].reset_index(drop=True)
        found["start"] += place
        at = np.repeat(bounds, windows) + place
        a, b = neighbours(hashes, WINDOW)[at], neighbours(mixed(~hashes), WINDOW)[at]
        yield found.assign(**{"from": place, "a": a.view(np.int64), "b": b.view(np.int64)})


def matches(texts: DataFrame, tables: Workspace) -> DataFrame:
    """``id, key, start, end``: words of ``texts`` (``id, key, text``) that were told before."""
    cuts = texts.mapInPandas(_find, f"id long, key int, {SEGMENT}").repartition("anchor")
    same_anchor, same_content = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content")
    cuts = cuts.withColumns(
        {
            "copy": F.row_number().over(same_content.orderBy(*ROW, "start")),
            "copies": F.count("*").over(same_content),
            "total": F.count("*").over(same_anchor),
        }
    ).where("total > 1 or settled")
    words = F.sum(F.when(F.col("copy") == 1, F.col("windows") + WINDOW)).over(same_anchor)
    cuts = tables.keep(cuts.withColumn("hot", words > SHARD_WORDS).drop("total"), "segments")

    wanted = F.struct("start", "windows", "at", "size", "anchor", "content", "copies", "hot")
    by_text = cuts.where("copy = 1 and not settled").groupBy(ROW).agg(F.collect_list(wanted).alias("segments"))
    pieces = by_text.join(texts, ROW).select(*ROW, F.inline("segments"), "text")
    piece = F.expr("substring(text, at + 1, size)").alias("text")
    pieces = tables.keep(pieces.select(*ROW, "start", "windows", "anchor", "content", "copies", "hot", piece), "pieces", ["hot"])

    shards = pieces.where("not hot").drop("hot").repartition("anchor").sortWithinPartitions("anchor", *ROW, "start")
    found = shards.mapInPandas(_search, f"anchor long, content long, {STRETCH}")

    windows = pieces.where("hot").mapInPandas(_hash_windows, "anchor long, content long, id long, key int, start int, `from` int, a long, b long")
    windows = tables.keep(windows, "windows")
    firsts = tables.keep(windows.groupBy("a", "b").agg(F.min(F.struct(*ROW, "start")).alias("first")), "first-windows")
    counted = windows.join(firsts, ["a", "b"]).select("anchor", "content", "from", F.col("from").alias("to"), "first")

    stretches = tables.keep(found.unionByName(counted), "stretches")
    place = F.struct("id", "key", (F.col("start") + F.col("from")).alias("start"))
    told = cuts.where("not settled").join(stretches, ["anchor", "content"]).where(place > F.col("first"))
    whole = cuts.where("settled").withColumns({"from": F.lit(0), "to": F.col("windows") - 1})
    return told.select(*ROW, "start", "from", "to").unionByName(whole.select(*ROW, "start", "from", "to")).select(
        *ROW, (F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to") + WINDOW).alias("end")
    )


def without(text: bytes, marked: list[tuple[int, int]]) -> tuple[int, int, bytes]:
    """The number of words, those removed, and the others joined by one blank."""
    if not marked:
        words = text.split()
        return len(words), 0, b" ".join(words)
    starts, ends, _ = hashed_words(text)
    kept, after, removed = [], 0, 0
    for start, end in [*sorted(marked), (len(starts), len(starts))]:
        if start > after:
            kept.append(b" ".join(text[starts[after] : ends[start - 1]].split()))
        removed += max(0, end - max(start, after))
        after = max(after, end)
    return len(starts), removed, b" ".join(kept)


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [
            without(text, [] if marked is None else [(m["start"], m["end"]) for m in marked])
            for text, marked in zip(batch.text, batch.marked)
        ]
        told = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])
        yield told.assign(doc_id=batch.doc_id.to_numpy(), kept=[kept.decode() for kept in told.kept])


def remove_told_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` of every document; ``kept`` are its other words, joined by blanks."""
    tables = Workspace(docs.sparkSession, "told-passages")
    texts = docs.select(
        id_text(F.col("doc_id")).alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"),
        F.hash(F.coalesce("text", F.lit(""))).alias("key"),
        utf8(F.col("text")).alias("text"),
    )
    marks = matches(texts.drop("doc_id"), tables)
    by_text = marks.groupBy(ROW).agg(F.collect_set(F.struct("start", "end")).alias("marked"))
    joined = texts.join(by_text, ROW, "left").select("doc_id", "text", "marked")
    kept = joined.mapInPandas(_remove, "doc_id string, n_words long, n_removed long, kept string")
    return kept.withColumn("doc_id", F.col("doc_id").cast("long"))
