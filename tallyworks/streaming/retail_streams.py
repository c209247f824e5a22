"""Streaming jobs over retail lines: ingest with quarantine, dictionary and basket upserts.

Retail lines carry no event-time guarantee.  Validation keeps no state; the dictionary and the
baskets are streaming aggregations with one state entry per stock code or invoice, whose rules
(``max`` of a ranked struct; set union and count) give the same result for any batching and order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.retail import item_dictionary
from tallyworks.plans.jobs import validate_retail, write_by_status
from tallyworks.sources.io import is_committed
from tallyworks.streaming.common import read_latest, run_batches, upsert_running_values


def retail_ingest_stream(stream: DataFrame, rows: str, checkpoint: str) -> None:
    """Validate arriving lines into ``rows``, partitioned by batch and ``status``.

    Each batch is validated once and written once as ``rows/batch=<id>``, itself split
    into ``status=clean`` and ``status=quarantine``; a replayed batch finds its part
    committed and writes nothing, so every input row lands exactly once.  Read the two
    sides with :func:`tallyworks.plans.jobs.read_clean` and ``read_quarantine``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{rows}/batch={batch_id}"
        if not is_committed(batch.sparkSession, path):
            write_by_status(validate_retail(batch), path, "append")

    run_batches(stream, checkpoint, write)


def item_dictionary_merge(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Keep the latest description of each stock code, or the code itself until it has one."""
    upsert_running_values(item_dictionary(stream), table, checkpoint)


def read_dictionary(spark: SparkSession, table: str) -> DataFrame:
    """``(stock_code, description)`` so far."""
    return read_latest(spark, table, "stock_code")


def retail_baskets_upsert(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Keep the distinct items and the number of lines of each invoice."""
    baskets = (
        stream.where(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(F.array_sort(F.collect_set("stock_code")).alias("items"), F.count("stock_code").alias("lines"))
    )
    upsert_running_values(baskets, table, checkpoint)


def read_baskets(spark: SparkSession, table: str) -> DataFrame:
    """``(invoice_no, items, lines)``: one row per invoice."""
    return read_latest(spark, table, "invoice_no")
