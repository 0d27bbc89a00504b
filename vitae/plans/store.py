"""Updating stored document tables from newly computed documents.

All three updates are a join on ``person_id`` between the stored table and
the new documents (both keyed, unique per person), so they shuffle each side
once by person and never collect either side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitae.functions.dates import iso_day
from vitae.schemas import SNAPSHOT_COLUMNS

DOC_COLUMNS = [c for c in SNAPSHOT_COLUMNS if c != "person_id"]


def keyed_replace(stored: DataFrame, new: DataFrame) -> DataFrame:
    """New documents replace stored ones whole; other stored documents stay."""
    fresh = new.select("person_id", F.lit("new").alias("origin"), *DOC_COLUMNS)
    kept = stored.join(new.select("person_id"), "person_id", "left_anti").select(
        "person_id", F.lit("stored").alias("origin"), *DOC_COLUMNS
    )
    return fresh.unionByName(kept)


def keyed_upsert(stored: DataFrame, updates: DataFrame, supplied) -> DataFrame:
    """Supplied non-null values overwrite stored ones; everything else is kept."""
    s, u = stored.alias("s"), updates.alias("u")
    joined = s.join(u, F.col("s.person_id") == F.col("u.person_id"), "full_outer")
    cols = [F.coalesce(F.col("u.person_id"), F.col("s.person_id")).alias("person_id")]
    for c in DOC_COLUMNS:
        if c in supplied:
            cols.append(F.coalesce(F.col(f"u.{c}"), F.col(f"s.{c}")).alias(c))
        else:
            cols.append(F.col(f"s.{c}").alias(c))
    return joined.select(*cols)


def snapshot_refresh(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Per person, the newer of the stored and the new document, whole.

    The new version wins when nothing is stored, when the stored day is null
    or unreadable, or when it is not later than the new day. A new version
    without a day never replaces a stored one that has a readable day.
    """
    s, n = stored.alias("s"), new.alias("n")
    joined = s.join(n, F.col("s.person_id") == F.col("n.person_id"), "full_outer")
    stored_day, new_day = iso_day(F.col("s.last_update")), iso_day(F.col("n.last_update"))
    take_new = (
        F.col("s.person_id").isNull()
        | (F.col("n.person_id").isNotNull() & (stored_day.isNull() | (new_day.isNotNull() & (stored_day <= new_day))))
    )
    chosen = joined.select(
        take_new.alias("_new"),
        F.struct(*[F.col(f"n.{c}").alias(c) for c in SNAPSHOT_COLUMNS]).alias("_n"),
        F.struct(*[F.col(f"s.{c}").alias(c) for c in SNAPSHOT_COLUMNS]).alias("_s"),
    )
    doc = F.when(F.col("_new"), F.col("_n")).otherwise(F.col("_s"))
    return chosen.select(
        doc["person_id"].alias("person_id"),
        F.when(F.col("_new"), F.lit("new")).otherwise(F.lit("stored")).alias("origin"),
        *[doc[c].alias(c) for c in DOC_COLUMNS],
    )


def report_table_rows(stored_reports: DataFrame, new_docs: DataFrame, index: str, period: str = "month") -> tuple:
    """(stored rows, new rows) of a period-keyed report table as ``(period, origin, body)``."""
    stored = (
        stored_reports.filter(F.col("index_name") == index)
        .dropDuplicates(["doc_id", "index_name"])
        .select(F.col("doc_id").alias(period), F.lit("stored").alias("origin"), "body")
    )
    fresh = new_docs.select(period, F.lit("new").alias("origin"), F.col("doc").alias("body"))
    return stored, fresh
