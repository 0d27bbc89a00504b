"""Publishing keyed messages to a topic or, offline, to a folder.

The frame must carry ``key`` and ``value`` text columns. With a topic
connector on the classpath, ``format="kafka"`` and its options publish to
the topic; otherwise any file format writes the same rows to a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish(messages: DataFrame, key: str, value: str, fmt: str = "json", path=None, order=None, **options) -> None:
    """Write ``(key, value)`` messages; ``order`` sorts them within each output partition."""
    out = messages.select(F.col(key).alias("key"), F.col(value).alias("value"), *([c for c in (order or [])]))
    if order:
        out = out.repartitionByRange(*order).sortWithinPartitions(*order)
    writer = out.write.format(fmt).options(**options)
    if path is None:
        writer.save()
    else:
        writer.mode("errorifexists").save(path)
