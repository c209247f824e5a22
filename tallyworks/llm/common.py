"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def utf8(text: Column) -> Column:
    """The UTF-8 bytes of a text column, empty for NULL."""
    return F.coalesce(text.cast("binary"), F.lit(b""))


def id_text(doc_id: Column) -> Column:
    """An id as text, for the way through pandas, where longs beside a NULL turn into doubles."""
    return doc_id.cast("long").cast("string")


def text_key(text: Column) -> Column:
    """A 128-bit fingerprint of a text (empty for NULL), as a struct of two longs.

    Together with the document id it names a row by its content, so that rows which
    repeat an id with another text stay apart and exact repeats share their results.
    """
    whole = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(whole).alias("a"), F.xxhash64(F.lit(1), whole).alias("b"))
