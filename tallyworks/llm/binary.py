"""Training sequences as binary matrices, packed by best-fit decreasing.

Documents are encoded, cut losslessly where they are longer than a sequence, and packed
from the longest piece down; a segment tree over the free room finds the sequence that a
piece fills best.  A task packs a bounded block of tokens at a time, so memory doesn't
depend on the size of its partition, and nothing is shuffled.

Each row is one sequence:

* ``input_ids``: the ids as little-endian unsigned 16-bit numbers, padded to the full length
* ``position_ids``: positions in the same form, starting again at 0 with every segment
* ``cu_seqlens``: cumulative segment lengths, from 0 up to the tokens in use
* ``doc_ids`` and ``starts``: for each segment its document and the document's ids before it

NULL texts count as empty: such a document is its end id alone.  Repeated rows are packed
each for itself, and an empty table gives no sequences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm import word_bpe
from tallyworks.llm.common import id_text, utf8

SEQUENCE_TOKENS = 2048
BLOCK_TOKENS = 1 << 22
END_ID = 1
PAD_ID = 0
# Sequences handed to Spark at a time.
ROWS_PER_BATCH = 1024

SEQUENCES = (
    "sequence_id long, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "doc_ids array<string>, starts array<long>, n_tokens int"
)


class RoomTree:
    """Bins by free room, with a segment tree that finds the tightest room of at least a length."""

    def __init__(self, size: int):
        self.width = 1 << size.bit_length()
        self.filled = [0] * (2 * self.width)
        self.bins: list[list[int]] = [[] for _ in range(self.width)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.width
        while node:
            self.filled[node] += change
            node >>= 1

    def put(self, room: int, bin_: int) -> None:
        self.bins[room].append(bin_)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return ``(room, bin)`` with the least room of ``length`` or more."""
        node = length + self.width
        while not self.filled[node]:
            while node & 1:  # a right child: what lies to the right of it begins further up
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.width:
            node *= 2
            node += not self.filled[node]
        room = node - self.width
        self._count(room, -1)
        return room, self.bins[room].pop()


def best_fit_decreasing(lengths: np.ndarray, size: int) -> list[list[int]]:
    """The pieces (as positions in ``lengths``) of each sequence, in the order they lie there."""
    tree, sequences = RoomTree(size), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        room, sequence = tree.take(length) or (size, len(sequences))
        if sequence == len(sequences):
            sequences.append([])
        sequences[sequence].append(piece)
        if room > length:
            tree.put(room - length, sequence)
    return sequences


def sequence_row(pieces: list[tuple[str | None, int, np.ndarray]], size: int) -> tuple:
    """The columns after ``sequence_id`` for pieces ``(doc_id, start, ids)``."""
    lengths = [len(ids) for _, _, ids in pieces]
    ends = np.cumsum([0, *lengths])
    ids, positions = np.full(size, PAD_ID, "<u2"), np.zeros(size, "<u2")
    ids[: ends[-1]] = np.concatenate([ids for _, _, ids in pieces])
    positions[: ends[-1]] = np.arange(ends[-1]) - np.repeat(ends[:-1], lengths)
    doc_ids, starts = [doc_id for doc_id, _, _ in pieces], [start for _, start, _ in pieces]
    return ids.tobytes(), positions.tobytes(), ends.tolist(), doc_ids, starts, int(ends[-1])


def packer(tokenizer: str, size: int, block_tokens: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The function that packs one partition of ``doc_id, text`` (UTF-8 bytes) rows."""
    names = [field.split()[0] for field in SEQUENCES.split(", ")]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str | None, int, np.ndarray]]:
        encoder = word_bpe.load(tokenizer)
        for batch in batches:
            for doc_id, text in zip(batch.doc_id, batch.text):
                ids = np.append(encoder.encode(text), np.uint16(END_ID))
                for start in range(0, len(ids), size):
                    yield None if pd.isna(doc_id) else doc_id, start, ids[start : start + size]

    def pack_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        next_id = TaskContext.get().partitionId() << 32
        pieces, held, more = [], 0, cut(batches)
        while True:
            piece = next(more, None)
            if piece:
                pieces.append(piece)
                held += len(piece[2])
            if not piece or held >= block_tokens:
                sequences = best_fit_decreasing(np.array([len(ids) for _, _, ids in pieces], int), size)
                for first in range(0, len(sequences), ROWS_PER_BATCH):
                    some = sequences[first : first + ROWS_PER_BATCH]
                    rows = [(next_id + i, *sequence_row([pieces[p] for p in s], size)) for i, s in enumerate(some)]
                    next_id += len(rows)
                    yield pd.DataFrame(rows, columns=names)
                pieces, held = [], 0
            if not piece:
                return

    return pack_partition


def packed_matrices(
    docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """The corpus as packed sequences; ``tokenizer`` is the path of a word BPE file.

    ``size`` is at most 65,535 tokens.  The result is written as it is, e.g. with
    ``.write.parquet(...)``; ``numpy.frombuffer(row.input_ids, "<u2")`` reads a row.
    """
    texts = docs.select(id_text(F.col("doc_id")).alias("doc_id"), utf8(F.col("text")).alias("text"))
    packed = texts.mapInPandas(packer(tokenizer, size, block_tokens), SEQUENCES)
    return packed.withColumn("doc_ids", F.col("doc_ids").cast("array<long>"))
