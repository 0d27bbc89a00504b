"""Exact duplicate removal that treats very frequent texts apart from the rest.

Misra-Gries summaries find the digests that many documents share. Their exact
counts and winners fit a broadcast of bounded size, so the bulk of all copies
is settled where it is read. Only the remaining digests, none of them
frequent, are shuffled to find their groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitae.llm.tables import written


def _summaries(counters: int):
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, int] = {}
        for batch in batches:
            found = batch.column(0).value_counts()
            for digest, n in zip(found.field(0).to_pylist(), found.field(1).to_pylist(), strict=True):
                counts[digest] = counts.get(digest, 0) + n
            if len(counts) > counters:
                cut = sorted(counts.values(), reverse=True)[counters]
                counts = {d: n - cut for d, n in counts.items() if n > cut}
        yield pa.RecordBatch.from_pydict(
            {"digest": pa.array(list(counts), pa.string()), "n": pa.array(list(counts.values()), pa.int64())}
        )

    return summarize


def frequent_winners(rows: DataFrame, counters: int = 1000) -> DataFrame:
    """Exact count and greatest ``(doc_id, row)`` of each frequent ``digest`` of ``rows``.

    A digest counts as frequent if its summed Misra-Gries estimate exceeds
    ``total / (counters + 1)``. As estimates never exceed true counts, at most
    ``counters`` digests do, and none with twice that share is missed.
    """
    floor = max(1.0, rows.count() / (counters + 1))
    estimates = rows.select("digest").mapInArrow(_summaries(counters), "digest string, n long")
    frequent = estimates.groupBy("digest").agg(F.sum("n").alias("n")).where(F.col("n") > floor).select("digest")
    return (
        rows.join(F.broadcast(frequent), "digest")
        .groupBy("digest")
        .agg(F.max(F.struct("doc_id", "row")).alias("winner"), F.count(F.lit(1)).alias("group_size"))
    )


def duplicate_groups(docs: DataFrame, counters: int = 1000) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Documents with identical texts form a group, of which the row with the
    greatest ``doc_id`` stays. A null text counts as empty. A null ``doc_id``
    ranks below all others. If rows repeat a group's greatest ``doc_id``, one
    of them stays. An empty table gives no rows; other columns are ignored.
    """
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)
    rows = written(docs.select("doc_id", digest.alias("digest"), F.monotonically_increasing_id().alias("row")), "digests")
    winners = written(frequent_winners(rows, counters), "frequent-digests")
    # At most ``counters`` rows, see frequent_winners.
    settled = rows.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    others = rows.join(F.broadcast(winners.select("digest")), "digest", "left_anti").select(
        "digest", "doc_id", "row",
        F.max(F.struct("doc_id", "row")).over(group).alias("winner"),
        F.count(F.lit(1)).over(group).alias("group_size"),
    )
    return settled.select(*others.columns).union(others).select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, counters: int = 1000) -> DataFrame:
    """``docs`` with one whole row per distinct text: the one that ``duplicate_groups`` keeps.

    Copies of frequent texts are dropped where they are read; what is left is
    shuffled once. All columns pass through, whatever their names.
    """
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", digest.alias("digest"))
    winners = written(frequent_winners(rows.select("digest", "doc_id", F.lit(0).alias("row")), counters), "frequent-digests")
    best = F.broadcast(winners.select("digest", F.col("winner.doc_id").alias("best_id"), F.lit(True).alias("frequent")))
    left = rows.join(best, "digest", "left").where(
        F.col("frequent").isNull() | F.col("doc_id").eqNullSafe(F.col("best_id"))
    )
    rank = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("doc_id").desc_nulls_last()))
    return left.select("doc", "digest", "doc_id").withColumn("rank", rank).where("rank = 1").select("doc.*")
