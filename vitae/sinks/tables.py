"""Table writers that never overwrite what the same job reads.

* A keyed document table is written as a new version folder; readers use
  the returned path. Replacing a table never touches the version being read.
* A period-keyed table is partitioned by its key and written with dynamic
  partition overwrite, so a write replaces exactly the keys it carries and
  writing the same rows twice leaves the same table.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_version_path(table_root: str) -> str:
    return f"{table_root.rstrip('/')}/version-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, table_root: str) -> str:
    """Write ``df`` as a new version of the table; returns the version folder."""
    path = new_version_path(table_root)
    df.write.mode("errorifexists").parquet(path)
    return path


def write_keyed_partitions(df: DataFrame, path: str, *keys: str) -> None:
    """Replace the partitions of ``keys`` values present in ``df``; keep all others.

    Rows are dealt out by ``keys`` first, so that few files are written; Spark splits
    the rows of a large partition among several tasks.
    """
    (
        df.hint("rebalance", *[F.col(k) for k in keys])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path)
    )


def read_keyed_partitions(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a partitioned table with its declared schema (no partition type inference)."""
    return spark.read.schema(schema).parquet(path)


def create_keyed_table(spark: SparkSession, path: str, schema, *keys: str) -> None:
    """Make an empty partitioned table at ``path`` unless one is there."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*keys).parquet(path)
