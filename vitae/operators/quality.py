"""Feed-quality checks returned as small DataFrames.

Each check is a single aggregation pass (two-level where it needs a group
count), so it runs over any table size with a fixed-size result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitae.functions.dates import iso_day, is_iso_shaped


def _count_if(cond):
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def _rows_of(one_row: DataFrame, names, label: str, values) -> DataFrame:
    """Turn a one-row frame of ``<name>_<value>`` columns into one row per name."""
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(n).alias(label), *[F.col(f"{n}__{v}").alias(v) for v in values])
                for n in names
            ]
        )
    )
    return one_row.select(stacked.alias("_r")).select("_r.*")


def null_profile(events: DataFrame) -> DataFrame:
    """Null count of every top-level column; empty strings or arrays are not null."""
    cols = events.columns
    counts = events.agg(*[_count_if(F.col(c).isNull()).alias(f"{c}__null_count") for c in cols])
    return _rows_of(counts, cols, "column_name", ["null_count"])


def feed_summary(events: DataFrame) -> DataFrame:
    """Rows, distinct ids (null counts as one), null ids, earliest and latest strict day."""
    day = iso_day("last_update")
    null_ids = _count_if(F.col("person_id").isNull())
    return events.agg(
        F.count(F.lit(1)).alias("total_rows"),
        (F.countDistinct("person_id") + F.when(null_ids > 0, 1).otherwise(0)).cast("long").alias("distinct_ids"),
        null_ids.alias("null_ids"),
        F.min(day).alias("earliest_update"),
        F.max(day).alias("latest_update"),
    )


def array_coverage(events: DataFrame) -> DataFrame:
    """Events with and without skills and employers (a null element counts as one)."""
    with_skills = F.coalesce(F.array_size("skills_after"), F.lit(0)) > 0
    with_companies = F.coalesce(F.array_size("companies"), F.lit(0)) > 0
    return events.agg(
        _count_if(with_skills).alias("with_skills"),
        _count_if(~with_skills).alias("without_skills"),
        _count_if(with_companies).alias("with_companies"),
        _count_if(~with_companies).alias("without_companies"),
    )


def _job_values(field: str, cond) -> F.Column:
    """Number of job elements whose ``field`` satisfies ``cond``."""
    return F.coalesce(F.array_size(F.filter("companies", lambda j: cond(j[field]))), F.lit(0))


def _present(c):
    return c.isNotNull()


def _malformed(c):
    """A present value not shaped ``yyyy-MM-dd``."""
    return c.isNotNull() & ~is_iso_shaped(c)


def malformed_dates(events: DataFrame) -> DataFrame:
    """Per date field, present values and those not shaped ``yyyy-MM-dd``."""
    sums = events.agg(
        _count_if(F.col("last_update").isNotNull()).alias("last_update__checked"),
        _count_if(_malformed(F.col("last_update"))).alias("last_update__malformed"),
        _count_if(F.col("date").isNotNull()).alias("date__checked"),
        _count_if(_malformed(F.col("date"))).alias("date__malformed"),
        F.sum(_job_values("date_from", _present)).cast("long").alias("date_from__checked"),
        F.sum(_job_values("date_from", _malformed)).cast("long").alias("date_from__malformed"),
        F.sum(_job_values("date_to", _present)).cast("long").alias("date_to__checked"),
        F.sum(_job_values("date_to", _malformed)).cast("long").alias("date_to__malformed"),
    )
    sums = sums.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in sums.columns])
    return _rows_of(sums, ["last_update", "date", "date_from", "date_to"], "field", ["checked", "malformed"])


def snapshot_checks(docs: DataFrame) -> DataFrame:
    """One row validating a stored snapshot's identity, job dates and placeholders."""

    def in_jobs(cond):
        return F.coalesce(F.array_size(F.filter("experiences", cond)), F.lit(0))

    per_doc = docs.select(
        "person_id",
        (in_jobs(lambda j: _malformed(j["date_from"])) + in_jobs(lambda j: _malformed(j["date_to"]))).alias("bad_dates"),
        in_jobs(lambda j: j["company_name"].isNull() & j["date_from"].isNull()).alias("placeholders"),
        (in_jobs(lambda j: j["company_name"].isNotNull() | j["date_from"].isNotNull()) == 0).alias("no_real_jobs"),
        _malformed(F.col("last_update")).alias("bad_update"),
    )
    per_id = per_doc.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("bad_dates").alias("bad_dates"),
        F.sum("placeholders").alias("placeholders"),
        _count_if(F.col("no_real_jobs")).alias("no_real_jobs"),
        _count_if(F.col("bad_update")).alias("bad_update"),
    )
    totals = per_id.agg(
        F.sum("n").alias("docs"),
        _count_if(F.col("n") > 1).alias("repeated_ids"),
        F.sum("bad_dates").alias("bad_job_dates"),
        F.sum("placeholders").alias("placeholder_jobs"),
        F.sum("no_real_jobs").alias("docs_without_real_jobs"),
        F.sum("bad_update").alias("last_update_bad"),
    )
    return totals.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in totals.columns])
