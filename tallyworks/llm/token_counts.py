"""Token counts of whole texts under a byte-level BPE, through a two-tier lookup.

Texts are cut into chunks at single spaces, which no pre-token crosses, so a chunk has as
many tokens in one text as in another.  The first tier is a compact table with the lengths
of frequent chunks, broadcast to all workers; chunks that it lacks are encoded once and
remembered in a cache of each Python worker.  Nothing is shuffled: the frequent chunks are those
of about ``SAMPLE_DOCUMENTS`` texts.  Which chunks are in the table affects the speed alone.
Both tiers hold short chunks only, so their size is bounded for scripts without spaces too.

NULL and empty texts have zero tokens.  Repeated rows are counted alike.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

MAX_TOKENS = 1024
# Texts that fill the broadcast table, the chunks taken from each, and the entries of the table.
SAMPLE_DOCUMENTS = 1_000
SAMPLE_CHUNKS = 500
FREQUENT_CHUNKS = 50_000
# Chunks that a worker remembers, and their greatest length; together they take less than 100 MB.
HELD_CHUNKS = 400_000
LONGEST_HELD = 24

# A space with white space beside it may belong to a longer pre-token.
WIDE_GAP = re.compile(r"\s | \s")
SINGLE_SPACE = re.compile(r"(?<!\s) (?!\s)")


def chunks(text: str) -> list[str]:
    """The text cut at its single spaces."""
    return SINGLE_SPACE.split(text) if WIDE_GAP.search(text) else text.split(" ")


class ChunkLengths(dict):
    """Tokens of each chunk that follows a space."""

    def __init__(self, path: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self.tokenizer = Tokenizer.from_file(path)
        self.limit = len(frequent) + HELD_CHUNKS

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def __missing__(self, chunk: str) -> int:
        length = self.encoded(" " + chunk)
        if len(chunk) <= LONGEST_HELD and len(self) < self.limit:
            self[chunk] = length
        return length

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        first, *rest = chunks(text)
        return self.encoded(first) + sum(map(self.__getitem__, rest))


@functools.lru_cache(1)
def _worker_lengths(path: str, table: Broadcast) -> ChunkLengths:
    return ChunkLengths(path, table.value)


def _propose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The most frequent short chunks of each text."""
    for batch in batches:
        rows = []
        for text in batch.text:
            rows += Counter(c for c in chunks(text)[1:] if len(c) <= LONGEST_HELD).most_common(SAMPLE_CHUNKS)
        yield pd.DataFrame(rows, columns=["chunk", "n"])


def frequent_chunks(docs: DataFrame) -> list[str]:
    """The most frequent chunks of a sample of texts, at most ``FREQUENT_CHUNKS``."""
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    sample = texts.sample(min(1.0, SAMPLE_DOCUMENTS / max(docs.count(), 1)), seed=7)
    counts: Counter[str] = Counter()
    for chunk, n in sample.mapInPandas(_propose, "chunk string, n long").collect():
        counts[chunk] += n
    return [chunk for chunk, _ in counts.most_common(FREQUENT_CHUNKS)]


def count_tokens(docs: DataFrame, tokenizer: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``max_tokens``).

    ``tokenizer`` is the path of a byte-level BPE file of the ``tokenizers`` library.
    Existing columns of these names are replaced.
    """
    lengths = ChunkLengths(tokenizer, {})
    table = docs.sparkSession.sparkContext.broadcast({c: lengths.encoded(" " + c) for c in frequent_chunks(docs)})

    @pandas_udf(LongType())
    def n_tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _worker_lengths(tokenizer, table)
        for batch in texts:
            yield batch.map(known.count)

    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({"n_bytes": F.octet_length(text).cast("long"), "n_tokens": n_tokens(text)}).withColumn(
        "over_limit", F.col("n_tokens") > max_tokens
    )
