"""Line-first quality cleaning.

Every line is judged on its own (symbols, shouting, navigation, boilerplate, missing
end punctuation) and failing lines are removed; a document is then rejected when it
loses too much of its text that way, or when it fails the base rules on length and
repetition.  A document is measured whole, in one pass over its bytes, so there is no
shuffle and a task holds one Arrow batch at a time.

Words are runs of characters other than ASCII white space.  NULL and empty texts have no
words and are rejected; repeated rows are judged alike.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tallyworks.llm.common import utf8

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A document may lose this share of its words to the line rules.
MAX_LOST_PERCENT = 40

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
LINE_ENDS = tuple(s.encode() for s in (".", "!", "?", ":", ";", '"', "'", ")", "…", "”", "’", "»", "。", "！", "？"))
SEPARATORS = re.compile("[|>]|»|›|•|·".encode())
UPPER = bytes(range(ord("A"), ord("Z") + 1))
LOWER = bytes(range(ord("a"), ord("z") + 1))
BOILERPLATE = re.compile(
    rb"all rights reserved|licensed under|terms of (?:use|service)|privacy policy|cookie policy|"
    rb"we use cookies|lorem ipsum|enable javascript|subscribe to our|sign up for|click here|"
    rb"share on (?:facebook|twitter)|powered by|\(c\) ?\d{4}|copyright \d{4}",
    re.IGNORECASE,
)
# Longer lines are prose, which may mention such a phrase or be cut off.
SHORT_LINE = 40

ROWS_PER_PORTION = 1_000

COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines_removed", "n_words_removed",
]
MEASURES = StructType([StructField(name, LongType()) for name in COUNTS] + [StructField("cleaned", BinaryType())])


def line_fails(line: bytes, words: int) -> bool:
    """True when a line with ``words`` (at least one) words isn't running text."""
    symbols = len(line) - len(line.translate(None, SYMBOLS))
    if 4 * symbols > words:
        return True
    upper = len(line) - len(line.translate(None, UPPER))
    lower = len(line) - len(line.translate(None, LOWER))
    if words > 3 and upper > lower:
        return True
    if len(SEPARATORS.findall(line)) * 4 > words:
        return True
    if words <= SHORT_LINE and BOILERPLATE.search(line):
        return True
    return words <= SHORT_LINE and not line.rstrip().endswith(LINE_ENDS)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window which occurs at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = end = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + 3 - max(start, end)
            end = start + 3
    return covered


def measure(text: bytes) -> tuple:
    """The fields of ``MEASURES`` for one text."""
    whole = text.decode("utf-8", "replace")
    words = text.split()
    lines = text.split(b"\n")
    filled = [line for line in lines if line.strip()]
    kept, removed, lost = [], 0, 0
    for line in lines:
        n = len(line.split())
        if n and line_fails(line, n):
            removed += 1
            lost += n
        else:
            kept.append(line)
    return (
        len(words),
        len(whole) - sum(map(whole.count, WHITE_SPACE)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(filled) - len(set(filled)),
        repeated_words(words),
        removed,
        lost,
        b"\n".join(kept),
    )


@pandas_udf(MEASURES)
def _measured(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        # Cleaned texts are as large as the texts, so they leave in smaller portions.
        for first in range(0, len(batch), ROWS_PER_PORTION):
            portion = batch.iloc[first : first + ROWS_PER_PORTION]
            yield pd.DataFrame([measure(text) for text in portion], columns=MEASURES.names)


def judge(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``quality``: the measures, ``base_failed`` and ``kept``.

    ``quality.cleaned`` is the text without its failing lines.  An existing column named
    ``quality`` is replaced.
    """
    m = F.col("quality")
    base_failed = (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEATED_PERCENT * m.n_words)
    lost = 100 * m.n_words_removed > MAX_LOST_PERCENT * m.n_words
    return (
        # Marked as not deterministic, so that a filter on the verdict doesn't measure texts again.
        docs.withColumn("quality", _measured.asNondeterministic()(utf8(F.col(text))))
        .withColumn("quality", m.withField("cleaned", m.cleaned.cast("string")).withField("base_failed", base_failed))
        .withColumn("quality", m.withField("kept", ~m.base_failed & ~lost))
    )


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their failing lines removed and ``n_chars`` renewed."""
    judged = judge(docs).where("quality.kept")
    cleaned = judged.withColumn("text", F.col("quality.cleaned")).withColumn("n_chars", F.char_length("text").cast("long"))
    return cleaned.select(docs.columns)
