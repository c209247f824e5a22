"""Shared pieces of the streaming jobs: sources, triggers and tables of running values."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

# How far behind the newest posting time an activity may still arrive.  Deliveries
# are promised at most six hours late; one extra hour keeps boundary cases inside.
ACTIVITY_LATENESS = "7 hours"


ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session names a provider already.

    Exact dedup keeps one entry per activity id; RocksDB keeps that state on local disk
    with checkpointed changelogs instead of in executor memory.  The provider is
    recorded in each query's checkpoint on its first start, so set it before starting.
    """
    if spark.conf.get(_PROVIDER_KEY, None) is None:
        spark.conf.set(_PROVIDER_KEY, ROCKSDB_STATE)


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None = None) -> Iterator[int]:
    """Start streaming queries inside this block with ``partitions`` state partitions.

    A stateful query fixes its number of state partitions (``spark.sql.shuffle.partitions``)
    at its first start and keeps it for the life of its checkpoint.  The default is one
    partition per task slot of the cluster, so state is spread over every core without
    hundreds of near-empty state stores on a small cluster.  The session's own setting is
    restored when the block ends; a started query keeps the value it started with.
    """
    key = "spark.sql.shuffle.partitions"
    wanted = partitions or spark.sparkContext.defaultParallelism
    previous = spark.conf.get(key)
    spark.conf.set(key, str(wanted))
    try:
        yield wanted
    finally:
        spark.conf.set(key, previous)


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A parquet file stream over ``path`` (a folder or a glob) with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def only(path: str) -> str:
    """A pattern that matches just ``path``: a file stream needs a folder or a pattern, not a file."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any.

    Rows that came later than the query's watermark allows are dropped; their number is logged.
    """
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    late = sum(op.numRowsDroppedByWatermark for p in query.recentProgress for op in p.stateOperators)
    if late:
        logging.getLogger(__name__).warning("%s rows were later than the watermark and dropped", late)
    return query


def run_batches(df: DataFrame, checkpoint: str, write_batch: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    """Hand every batch that is available to ``write_batch``, and stop when the stream is caught up."""
    prefer_rocksdb_state(df.sparkSession)
    with state_partitions(df.sparkSession):
        query = (
            df.writeStream.outputMode(mode)
            .option("checkpointLocation", checkpoint)
            .foreachBatch(write_batch)
            .trigger(availableNow=True)
            .start()
        )
    run_until_caught_up(query)


def append_rows(df: DataFrame, table: str, checkpoint: str) -> None:
    """Append what the stream brings to ``table``, each row exactly once, also after a restart."""
    prefer_rocksdb_state(df.sparkSession)
    with state_partitions(df.sparkSession):
        query = (
            df.writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start(table)
        )
    run_until_caught_up(query)


def upsert_running_values(running: DataFrame, table: str, checkpoint: str) -> None:
    """Keep ``table`` current with a streaming aggregation, whose state holds the value of each key.

    Every batch appends the whole new value of the keys that it changed, with the batch's number;
    :func:`read_latest` takes the newest row of each key.  A batch that is run again after a crash
    appends equal rows, so nothing is lost or counted twice.  ``table`` and ``checkpoint``
    belong together: a new checkpoint needs a new table.
    """
    spark = running.sparkSession
    # An empty part, so that the table can be read before the first batch has ended.
    spark.createDataFrame([], running.schema.add("batch", "long")).write.mode("ignore").parquet(table)

    def append(changed: DataFrame, batch_id: int) -> None:
        changed.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(table)

    run_batches(running, checkpoint, append, mode="update")


def read_latest(spark: SparkSession, table: str, *keys: str) -> DataFrame:
    """The newest row of each key in a table that :func:`upsert_running_values` keeps."""
    rows = spark.read.parquet(table)
    values = [name for name in rows.columns if name not in (*keys, "batch")]
    latest = F.max_by(F.struct(*values), "batch").alias("latest")
    return rows.groupBy(*keys).agg(latest).select(*keys, "latest.*")
