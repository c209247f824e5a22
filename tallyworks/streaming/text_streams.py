"""Running word counts over a stream of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.words import line_word_count
from tallyworks.streaming.common import read_latest, upsert_running_values


def word_count_stream(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Keep the number of occurrences of each token."""
    upsert_running_values(line_word_count(stream), table, checkpoint)


def read_word_counts(spark: SparkSession, table: str) -> DataFrame:
    """``(word, occurrences)`` so far."""
    return read_latest(spark, table, "word")
