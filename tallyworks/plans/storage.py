"""Where jobs keep their outputs and intermediate tables.

Everything lies under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
read from the session, so every executor sees the same files and a lost executor's
work can be recomputed from them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is configured."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """Where a job keeps its current output; each run replaces the tables of the one before."""
    return f"{shared_root(spark)}/{job}/current"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty location for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/{job}/run-{uuid.uuid4().hex}"


class Workspace:
    """Intermediate tables of one run, in a fresh folder of the shared storage.

    Writing a table cuts the lineage: a lost executor costs the reading stage's tasks,
    never the work that made the table.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)

    def keep(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the table ``name`` and return it read back."""
        df.write.partitionBy(*(partition_by or [])).parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")
