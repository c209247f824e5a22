"""Bounded-space online packing of documents into token sequences.

Every input partition keeps a fixed number of open sequences.  A document goes, whole,
to the open sequence it fills best; when none has room, the fullest one is closed.  The
sequences still open at the end of each partition are few; groups of partitions merge
theirs, by best fit, from the largest piece down.  No token crosses a shuffle: only the
descriptions of the leftover pieces do.

NULL texts count as empty and hold only the closing id.  Repeated rows are packed each
for itself.  An empty table gives no pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm import word_bpe
from tallyworks.llm.binary import best_fit_decreasing
from tallyworks.llm.common import id_text, utf8
from tallyworks.plans.storage import Workspace

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 32
# Partitions whose leftovers are merged in one group.
MERGED_PARTITIONS = 64
# A sequence isn't closed with more padding than this; the next document is cut to fill it.
MAX_PADDING = 32
END_ID = 1

PIECES = (
    "doc_id string, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, part int, still_open boolean"
)


class OpenSequences:
    """A fixed number of partly filled sequences; ``used`` holds the tokens in each."""

    def __init__(self, count: int, size: int, first_id: int):
        self.size, self.next_id = size, first_id + count
        self.ids = list(range(first_id, first_id + count))
        self.used = [0] * count

    def best(self, length: int) -> int | None:
        """The fullest sequence with room for ``length`` tokens."""
        fitting = [(used, slot) for slot, used in enumerate(self.used) if used + length <= self.size]
        return max(fitting)[1] if fitting else None

    def fullest(self) -> int:
        return self.used.index(max(self.used))

    def add(self, slot: int, length: int) -> tuple[int, int]:
        """Put a piece into the sequence in ``slot``; gives its sequence id and offset."""
        place = self.ids[slot], self.used[slot]
        self.used[slot] += length
        if self.used[slot] == self.size:
            self.close(slot)
        return place

    def close(self, slot: int) -> None:
        self.ids[slot], self.used[slot] = self.next_id, 0
        self.next_id += 1


def place_document(length: int, open_: OpenSequences) -> Iterator[tuple[int, int, int, int]]:
    """Pieces ``(start, length, sequence_id, offset)`` of a document of ``length`` tokens."""
    start = 0
    while length - start >= open_.size:
        yield start, open_.size, open_.next_id, 0
        open_.next_id += 1
        start += open_.size
    while start < length:
        rest = length - start
        slot = open_.best(rest)
        if slot is None:
            slot = open_.fullest()
            room = open_.size - open_.used[slot]
            if room <= MAX_PADDING:
                open_.close(slot)
                continue
            rest = room
        yield start, rest, *open_.add(slot, rest)
        start += rest


def packer(tokenizer: str, size: int, slots: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The function that packs one partition of ``doc_id, text`` (UTF-8 bytes) rows."""

    def pack_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        encoder, open_ = word_bpe.load(tokenizer), OpenSequences(slots, size, part << 32)
        names = [field.split()[0] for field in PIECES.split(", ")]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.doc_id, batch.text):
                ids = np.append(encoder.encode(text).astype("<u4"), np.uint32(END_ID))
                for start, length, sequence, offset in place_document(len(ids), open_):
                    crc = zlib.crc32(ids[start : start + length])
                    rows.append((doc_id, start, length, crc, len(ids), sequence, offset, part, False))
            yield pd.DataFrame(rows, columns=names)
        # The still open sequences are told apart by an empty row that carries their id.
        markers = [(None, 0, 0, 0, 0, s, 0, part, True) for s, used in zip(open_.ids, open_.used) if used]
        yield pd.DataFrame(markers, columns=names)

    return pack_partition


def merge_leftovers(size: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """The function that packs one group's leftover pieces anew, from the largest down."""

    def merge(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["sequence_id", "offset"], ignore_index=True)
        lengths, first_id = pieces.length.to_numpy(), (1 << 62) + (int(key[0]) << 32)
        for number, sequence in enumerate(best_fit_decreasing(lengths, size)):
            pieces.loc[sequence, "sequence_id"] = first_id + number
            pieces.loc[sequence, "offset"] = np.cumsum([0, *lengths[sequence[:-1]]])
        return pieces

    return merge


def pack(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, slots: int = OPEN_SEQUENCES) -> DataFrame:
    """One row per piece of a document: where it lies in which sequence.

    ``tokenizer`` is the path of a word BPE file.  A document's ids end with ``END_ID``;
    ``start`` counts its ids before the piece, ``offset`` those before it in the sequence,
    and ``ids_crc32`` is the CRC-32 of the piece's ids as little-endian 32-bit numbers.
    """
    texts = docs.select(id_text(F.col("doc_id")).alias("doc_id"), utf8(F.col("text")).alias("text"))
    tables = Workspace(docs.sparkSession, "packing")
    packed = texts.mapInPandas(packer(tokenizer, size, slots), PIECES)
    packed = tables.keep(packed.withColumn("doc_id", F.col("doc_id").cast("long")), "pieces")
    still_open = packed.where("still_open").select("sequence_id")
    pieces = packed.where("not still_open").drop("still_open")
    leftover = pieces.join(still_open, "sequence_id", "left_semi").select(pieces.columns)
    merged = (
        leftover.groupBy(F.floor(F.col("part") / MERGED_PARTITIONS).alias("group"))
        .applyInPandas(merge_leftovers(size), leftover.schema)
    )
    done = pieces.join(still_open, "sequence_id", "left_anti").select(pieces.columns)
    return done.unionByName(merged).drop("part")
