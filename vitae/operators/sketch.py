"""Count-min sketch: occurrence estimates that never undercount.

With width ``w = ceil(e / eps)`` and depth ``d = ceil(ln(1 / delta))``, row
``r`` of the sketch adds every occurrence to cell ``hash_r(item) mod w``. An
item's estimate is the minimum of its ``d`` cells, which is at least the true
count and at most ``true + eps * N`` with probability ``1 - delta``.

The sketch is an aggregate over ``(row, cell)`` with at most ``d * w``
groups, so the shuffle carries at most that many rows per task and the
resulting table has a fixed, proven size that is safe to broadcast. Hashes
are seeded by row number only, so estimates depend on the multiset of items,
not on order or partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sketch_shape(eps: float, delta: float) -> tuple[int, int]:
    """(width, depth) of a sketch with error ``eps`` and failure probability ``delta``."""
    return math.ceil(math.e / eps), math.ceil(math.log(1.0 / delta))


def _cell(item, row: int, width: int):
    return F.pmod(F.xxhash64(F.lit(row), item), F.lit(width))


def count_min_estimates(occurrences: DataFrame, item: str, eps: float = 0.001, delta: float = 0.01) -> DataFrame:
    """``(item, estimated_count)`` for every distinct non-null item of an occurrence table."""
    width, depth = sketch_shape(eps, delta)
    present = occurrences.select(item).filter(F.col(item).isNotNull())
    cells = present.select(
        F.explode(F.array(*[F.struct(F.lit(r).alias("row"), _cell(F.col(item), r, width).alias("cell")) for r in range(depth)])).alias("_c")
    ).select("_c.*")
    sketch = cells.groupBy("row", "cell").agg(F.count(F.lit(1)).alias("cell_count"))
    items = present.distinct()
    probes = items.select(
        item,
        F.explode(F.array(*[F.struct(F.lit(r).alias("row"), _cell(F.col(item), r, width).alias("cell")) for r in range(depth)])).alias("_c"),
    ).select(item, "_c.*")
    # The sketch holds at most depth * width rows: a proven bound.
    joined = probes.join(F.broadcast(sketch), ["row", "cell"])
    return joined.groupBy(item).agg(F.min("cell_count").alias("estimated_count"))
