"""Job tenure: calendar months with a calendar label, day-count labels, longest job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitae.functions.dates import calendar_months, calendar_tenure_label, day_count_label, iso_day, job_day
from vitae.operators.events import latest_state
from vitae.operators.search import job_elements
from vitae.operators.snapshot import as_of_date


def _with_calendar(jobs: DataFrame, start, end) -> DataFrame:
    """Jobs with a start, with ``total_months`` and a calendar ``duration``."""
    timed = jobs.withColumn("_start", start).withColumn("_end", end).filter(F.col("_start").isNotNull())
    timed = timed.withColumn("total_months", calendar_months("_start", "_end"))
    return timed.withColumn("duration", calendar_tenure_label("_start", "_end", "total_months"))


def calendar_tenure(docs: DataFrame, as_of=None) -> DataFrame:
    """Every stored job with a readable start: whole calendar months and a calendar label."""
    jobs = job_elements(docs, "name")
    start = iso_day("date_from")
    end = F.coalesce(iso_day("date_to"), as_of_date(as_of))
    timed = _with_calendar(jobs, start, end)
    return timed.select(
        "person_id", "job_pos", "name", F.col("company_name").alias("company"), "total_months", "duration"
    )


def day_count_tenure(docs: DataFrame, as_of=None) -> DataFrame:
    """Every stored job with a readable start: day count and a 365/30-day label."""
    jobs = job_elements(docs)
    start = iso_day("date_from")
    end = F.coalesce(iso_day("date_to"), as_of_date(as_of))
    timed = jobs.withColumn("_start", start).withColumn("_end", end).filter(F.col("_start").isNotNull())
    return timed.select(
        "person_id",
        "job_pos",
        F.col("company_name").alias("company"),
        F.datediff("_end", "_start").cast("int").alias("days"),
        day_count_label("_start", "_end").alias("duration"),
    )


def longest_job(timed: DataFrame) -> DataFrame:
    """Per person, the job with the most whole months.

    Ties go to the earlier start, then the smaller employer name (nulls
    first), then the earlier end. A ``min`` over ordered structs: a two-phase
    aggregate, so a person with many jobs never needs a sort.
    """
    pick = F.min(
        F.struct(
            (-F.col("total_months")).alias("neg_months"),
            F.col("_start").alias("start"),
            F.col("company").alias("company"),
            F.col("_end").alias("end"),
            F.col("name").alias("name"),
            F.col("duration").alias("duration"),
        )
    ).alias("_best")
    return timed.groupBy("person_id").agg(pick).select(
        "person_id",
        F.col("_best.name").alias("name"),
        F.col("_best.company").alias("company"),
        (-F.col("_best.neg_months")).cast("int").alias("total_months"),
        F.col("_best.duration").alias("duration"),
    )


def work_duration(docs: DataFrame, as_of=None) -> DataFrame:
    """Each stored person's longest job with a readable start."""
    jobs = job_elements(docs, "name")
    start = iso_day("date_from")
    end = F.coalesce(iso_day("date_to"), as_of_date(as_of))
    timed = _with_calendar(jobs, start, end).withColumnRenamed("company_name", "company")
    return longest_job(timed)


def longest_stint(events: DataFrame, as_of=None) -> DataFrame:
    """Each person's longest job in their latest event, job dates read leniently."""
    latest = latest_state(events.select("event_seq", "person_id", "name", "last_update", "companies"))
    jobs = latest.select("person_id", "name", F.explode("companies").alias("_job")).select(
        "person_id",
        "name",
        F.col("_job.company_name").alias("company"),
        F.col("_job.date_from").alias("date_from"),
        F.col("_job.date_to").alias("date_to"),
    )
    start = job_day("date_from")
    end = F.coalesce(job_day("date_to"), as_of_date(as_of))
    return longest_job(_with_calendar(jobs, start, end))
