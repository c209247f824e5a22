"""From raw documents to packed training sequences, one stage after another.

``STAGES`` names the stages in order.  Each takes ``(spark, docs, tables_dir)``; all but the
last return documents with the columns they got.  :func:`run` applies them to the table
``documents`` and writes what each stage returns to shared storage before the next reads it.

Missing values are handled as each operator says.  Rows without ``doc_id`` are kept or dropped
like any others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm import decontamination, line_dedup, packing, quality, simhash
from tallyworks.llm.common import documents, text_key
from tallyworks.llm.queries import tokenizer_file
from tallyworks.plans.storage import Workspace


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` without the rows that have the id and text of one of ``rows`` (``doc_id, text_key``)."""
    gone = rows.select(F.struct("doc_id", "text_key").alias("name"))
    named = docs.select(F.struct("*").alias("row"), F.struct("doc_id", text_key(F.col("text")).alias("text_key")).alias("name"))
    return named.join(gone, named["name"].eqNullSafe(gone["name"]), "left_anti").select("row.*")


def clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes lines that aren't running text, and documents that lose too much or fail the base rules."""
    return quality.clean_documents(docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes lines that three or more documents share, except from the last one."""
    deduplicated = line_dedup.dedup_lines(docs)
    return deduplicated.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, the one with the smallest id."""
    return simhash.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes documents that hold an item of the table ``benchmark``."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _without(docs, decontamination.find_benchmark(docs, benchmark))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 2,048."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", clean),
    ("line dedup", drop_common_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last stage's result over the table ``documents``."""
    tables, docs = Workspace(spark, "corpus-pipeline"), documents(spark, tables_dir)
    for number, (_, stage) in enumerate(STAGES):
        docs = tables.keep(stage(spark, docs, tables_dir), f"stage-{number}")
    return docs
