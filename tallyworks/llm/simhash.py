"""Near-duplicate documents by SimHash, with a Golay code as fuzzy hash.

Two fingerprints are linked if they differ in at most four of 64 bits.  They are cut into
``4 + exact_blocks`` blocks, so at least ``exact_blocks`` blocks are equal.  The bits of the
other four are taken in two halves, of which one has at most two errors: a 23-bit half is
decoded to the codewords of the binary Golay code nearby (one or six), and halves that
differ in up to two bits share one of them.  Equal blocks and codeword number together are
a key; fingerprints with a common key are joined and their distance is verified.

=============  =================  ========  ==================================
exact_blocks   keys a document    key bits  suits
=============  =================  ========  ==================================
1 (default)    53                 25        up to about 100 million documents
2              160                33        billions of documents
=============  =================  ========  ==================================

Documents with one fingerprint are a single node of the graph, so copies never make pairs.
Words are runs of characters other than ASCII white space, A-Z in lower case.  A text with
fewer words than a shingle is one shingle; one without words (or NULL) has the fingerprint
zero.  An empty table gives an empty result.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, LongType

from tallyworks.llm.common import text_key, utf8
from tallyworks.llm.components import connected_components
from tallyworks.plans.storage import Workspace

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
EXACT_BLOCKS = 1
HASH_SEED = 42
# Hashes whose bits are counted at a time.
BLOCK = 1 << 14

GOLAY_BITS = 23
MESSAGE_BITS = 12
CHECK_BITS = GOLAY_BITS - MESSAGE_BITS
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
GENERATOR = 0b110001110101


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; zero for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = [0, *ends[:-1].tolist()]
    hashes = [
        xxhash.xxh64_intdigest(joined[start : end - 1], HASH_SEED)
        for start, end in zip(starts, ends[min(shingle_words, len(words)) - 1 :].tolist())
    ]
    ones = np.zeros(64, np.int64)
    for first in range(0, len(hashes), BLOCK):
        block = np.array(hashes[first : first + BLOCK], ">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


@functools.cache
def _check_bits() -> tuple[np.ndarray, np.ndarray]:
    """Remainders by the generator, of the upper 12 and of the lower 11 bits of a word."""
    upper = np.arange(1 << MESSAGE_BITS) << CHECK_BITS
    for bit in reversed(range(CHECK_BITS, GOLAY_BITS)):
        upper = np.where(upper >> bit & 1, upper ^ (GENERATOR << (bit - CHECK_BITS)), upper)
    return upper, np.arange(1 << CHECK_BITS)


def _remainder(words: np.ndarray) -> np.ndarray:
    upper, lower = _check_bits()
    return upper[words >> CHECK_BITS] ^ lower[words & ((1 << CHECK_BITS) - 1)]


@functools.cache
def _nearby() -> np.ndarray:
    """For each remainder, what turns a word's message bits into those of codewords nearby.

    With a parity bit added, every word lies within two bits of one codeword or within four
    bits of six; rows of the first kind repeat their only entry.
    """
    bits = [1 << i for i in range(GOLAY_BITS)] + [0]  # the parity bit isn't part of the word
    errors = [[0], *([sum(some)] for n in (2, 4) for some in combinations(bits, n))]
    errors = np.array(errors).ravel()
    order = np.argsort(_remainder(errors), kind="stable")
    found = np.split(errors[order], np.flatnonzero(np.diff(_remainder(errors)[order])) + 1)
    return np.array([np.resize(e >> CHECK_BITS, 6) for e in found])


def codeword_numbers(words: np.ndarray) -> np.ndarray:
    """The numbers of six codewords near each 23-bit word, one repeated where there is only one."""
    return (words >> CHECK_BITS)[:, None] ^ _nearby()[_remainder(words)]


def _blocks(exact_blocks: int) -> list[tuple[int, int]]:
    """First bit and width of each block."""
    count = MAX_DISTANCE + exact_blocks
    edges = [64 * i // count for i in range(count + 1)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def _joined_bits(prints: np.ndarray, blocks: list[tuple[int, int]]) -> np.ndarray:
    """The bits of some blocks side by side."""
    out = np.zeros(len(prints), np.uint64)
    for low, width in blocks:
        out = out << np.uint64(width) | prints >> np.uint64(low) & np.uint64((1 << width) - 1)
    return out


def fuzzy_keys(prints: np.ndarray, exact_blocks: int = EXACT_BLOCKS) -> np.ndarray:
    """Keys of unsigned 64-bit fingerprints, a row for each; its repeats are of no use.

    The low byte of a key is the number of its choice of equal blocks.
    """
    blocks, keys = _blocks(exact_blocks), []
    for choice, equal in enumerate(combinations(blocks, exact_blocks)):
        others = [block for block in blocks if block not in equal]
        width = min(GOLAY_BITS, sum(w for _, w in others) // 2)
        rest, equal_bits = _joined_bits(prints, others), _joined_bits(prints, list(equal))
        for half in range(2):
            word = (rest >> np.uint64(half * width) & np.uint64((1 << width) - 1)).astype(np.int64)
            left = (equal_bits.astype(np.int64) << 1 | half) << MESSAGE_BITS
            keys.append((left[:, None] | codeword_numbers(word)) << 8 | choice)
    return np.concatenate(keys, axis=1)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, text_key, fingerprint`` (a signed long) of every row."""

    @pandas_udf(LongType())
    def hashed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda text: fingerprint(text, shingle_words)).astype("int64")

    text = F.col("text")
    return docs.select("doc_id", text_key(text).alias("text_key"), hashed(utf8(text)).alias("fingerprint"))


def links(prints: DataFrame, max_distance: int = MAX_DISTANCE, exact_blocks: int = EXACT_BLOCKS) -> DataFrame:
    """Pairs ``u, v`` of distinct fingerprints that differ in at most ``max_distance`` (up to 4) bits."""

    @pandas_udf(ArrayType(LongType()))
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            rows = fuzzy_keys(batch.to_numpy().view(np.uint64), exact_blocks)
            yield pd.Series([np.unique(row) for row in rows])

    keyed = prints.select(F.col("fingerprint").alias("u"), F.explode(keys("fingerprint")).alias("key"))
    differing = F.col("u").bitwiseXOR(F.col("v"))
    masks = [
        sum(((1 << width) - 1) << low for low, width in equal)
        for equal in combinations(_blocks(exact_blocks), exact_blocks)
    ]
    equal_blocks = F.array(*[differing.bitwiseAND(F.lit(int(np.uint64(m).astype(np.int64)))) == 0 for m in masks])
    # Of all choices of equal blocks that a pair shares, only the first gives the link.
    first_choice = F.array_position(equal_blocks, True) == F.col("key").bitwiseAND(255) + 1
    # Each fingerprint becomes dozens of rows, which a size estimated from its table doesn't show, so
    # the join is told not to broadcast them.
    return (
        keyed.hint("merge").join(keyed.withColumnRenamed("u", "v"), "key")
        .where((F.col("u") < F.col("v")) & (F.bit_count(differing) <= max_distance) & first_choice)
        .select("u", "v")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    exact_blocks: int = EXACT_BLOCKS,
) -> DataFrame:
    """``doc_id, text_key, fingerprint, root, component_id`` of every row.

    ``component_id`` is the smallest id of the documents that a chain of links reaches,
    the document itself included; ``root`` is the smallest of their fingerprints.
    """
    tables = Workspace(docs.sparkSession, "simhash")
    rows = tables.keep(fingerprints(docs, shingle_words), "fingerprints")
    prints = tables.keep(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct")
    stars = connected_components(links(prints, max_distance, exact_blocks), tables)
    rooted = prints.join(stars.withColumnRenamed("u", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least_id", F.coalesce("v", "fingerprint").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = tables.keep(rooted.join(least, "root").select("fingerprint", "root", "component_id"), "components")
    return rows.join(named, "fingerprint").select("doc_id", "text_key", "fingerprint", "root", "component_id")


def keep_first(docs: DataFrame) -> DataFrame:
    """``docs`` with only the smallest id of each group of near-duplicates, as a single row.

    Rows without an id stay only where their whole group has none.
    """
    row_name = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_key").alias("name")
    first = near_duplicates(docs).select("root", row_name).groupBy("root").agg(F.min("name").alias("name"))
    named = docs.select(F.struct("*").alias("row"), "doc_id", text_key(F.col("text")).alias("text_key"))
    # One name for each group may be as many as there are documents, so they aren't broadcast.
    kept = named.select("row", row_name).join(first.hint("merge"), "name", "left_semi")
    return kept.dropDuplicates(["name"]).select("row.*")
