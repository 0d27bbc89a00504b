"""Global positions over a total order, computed without a single-partition window.

A sorted frame is range-partitioned by Spark's sort. It is checkpointed to
the shared folder so its partitioning is fixed, each row's position inside
its partition comes from ``monotonically_increasing_id``, and per-partition
row counts (one small row per partition) give each partition's offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitae.session import shared_dir

_LOCAL_BITS = 33


def global_positions(df: DataFrame, order, name: str = "position") -> DataFrame:
    """``df`` with a 1-based ``name`` column giving each row's place in ``order``."""
    shared_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    ids = ordered.withColumn("_id", F.monotonically_increasing_id())
    ids = ids.withColumn("_part", F.shiftright("_id", _LOCAL_BITS)).withColumn(
        "_local", F.col("_id") - F.shiftleft(F.col("_part"), _LOCAL_BITS)
    )
    # One row per partition: bounded by the number of partitions, so it is
    # safe to broadcast.
    sizes = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    placed = ids.join(F.broadcast(offsets), "_part")
    position = (F.col("_offset") + F.col("_local") + 1).cast("long")
    return placed.withColumn(name, position).drop("_id", "_part", "_local", "_offset")


def dense_positions(df: DataFrame, keys, order, name: str = "rank") -> DataFrame:
    """``df`` with the dense rank of its ``keys`` under ``order`` (nulls compare equal)."""
    distinct_keys = df.select(*keys).distinct()
    ranked = global_positions(distinct_keys, order, name)
    cond = [df[k].eqNullSafe(ranked[k]) for k in keys]
    return df.join(ranked, cond).select(*[df[c] for c in df.columns], ranked[name])
