"""Written intermediate tables and running totals shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitae.session import fresh_path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    Later steps read the files, so a lost executor costs a re-read and not a
    recomputation, and several readers see the same rows.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_totals(df: DataFrame, order: list[Column], totals: dict[str, Column], name: str) -> DataFrame:
    """``df`` with the inclusive running sum of each of ``totals`` over a global ``order``.

    Spark's range sort splits the rows into ordered parts. Each part sums its
    own rows, and one small row per part carries the sum of the parts before
    it, so no task sees more than one part.
    """
    values = {f"_value_{k}": v for k, v in totals.items()}
    placed = written(df.withColumns(values).orderBy(*order).withColumn("_part", F.spark_partition_id()), name)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per sorted part: the partition count bounds what is broadcast.
    starts = placed.groupBy("_part").agg(*[F.sum(c).alias(c) for c in values])
    starts = starts.select("_part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_start{c}") for c in values])
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.withColumns({f"_sum{c}": F.sum(c).over(inside) for c in values}).join(F.broadcast(starts), "_part")
    return summed.select(*df.columns, *[(F.col(f"_sum_value_{k}") + F.col(f"_start_value_{k}")).alias(k) for k in totals])
