"""Event-level operators: days, calendar periods, flattening and latest state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitae.functions.dates import iso_day, period_of

JOB_FIELDS = ("company_name", "date_from", "date_to")


def with_day(events: DataFrame, source: str = "last_update", name: str = "day") -> DataFrame:
    """Add the strict event day: a DATE for exact real ``yyyy-MM-dd`` text, else null."""
    return events.withColumn(name, iso_day(source))


def with_period(events: DataFrame, grain: str = "month", source: str = "last_update") -> DataFrame:
    """Add a ``month`` (``yyyy-MM``) or ``year`` (``yyyy``) column; null when undated."""
    return events.withColumn(grain, period_of(iso_day(source), grain))


def dated(events: DataFrame, grain: str = "month") -> DataFrame:
    """Events tagged with their period, undated ones removed."""
    return with_period(events, grain).filter(F.col(grain).isNotNull())


def month_slice(events: DataFrame, month: str) -> DataFrame:
    """Events of one ``yyyy-MM`` month, tagged with it."""
    tagged = with_period(events.select("event_seq", "person_id", "last_update"), "month")
    return tagged.filter(F.col("month") == F.lit(month)).select("event_seq", "person_id", "month")


def distinct_months(events: DataFrame) -> DataFrame:
    """The months holding at least one dated event."""
    return dated(events.select("last_update")).select("month").distinct()


def events_per_month(events: DataFrame) -> DataFrame:
    """Event count per month; undated events form one group with a null month."""
    tagged = with_period(events.select("last_update"), "month")
    return tagged.groupBy("month").agg(F.count(F.lit(1)).alias("events"))


def explode_companies(events: DataFrame) -> DataFrame:
    """One row per job in array order (``job_pos`` from 1).

    An event with a null or empty job list keeps one row whose job fields
    are null.
    """
    carried = [c for c in events.columns if c not in ("companies", "date")]
    flat = events.select(*carried, F.posexplode_outer("companies").alias("_pos", "_job"))
    return flat.select(
        *carried,
        F.when(F.col("_pos").isNotNull(), F.col("_pos") + 1).cast("int").alias("job_pos"),
        *[F.col("_job")[f].alias(f) for f in JOB_FIELDS],
    )


def latest_state(events: DataFrame, by=()) -> DataFrame:
    """Each non-null person's newest event within each ``by`` group.

    Newest means the greatest strict day, undated events ranking below every
    date, then the greatest ``event_seq``. Written as a ``max_by`` aggregate,
    so map-side combining keeps one candidate per person per task and a very
    active person never lands whole on one task.
    """
    by = list(by)
    day = iso_day("last_update")
    order_key = F.struct(day.isNotNull().alias("dated"), day.alias("day"), F.col("event_seq"))
    row = F.struct(*[F.col(c) for c in events.columns])
    return (
        events.filter(F.col("person_id").isNotNull())
        .groupBy(*by, "person_id")
        .agg(F.max_by(row, order_key).alias("_latest"))
        .select("_latest.*")
    )
