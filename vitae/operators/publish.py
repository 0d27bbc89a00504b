"""Publishing events as keyed JSON messages, and the replay producer's rewrites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitae.functions.dates import iso_day, next_month_day
from vitae.operators.ordering import dense_positions, global_positions
from vitae.schemas import RAW_EVENT_FIELDS

JSON_OPTIONS = {"ignoreNullFields": "false"}


def event_json(companies=None):
    """JSON object text of the ten raw fields, nulls written as null."""
    fields = [
        (companies if (f == "companies" and companies is not None) else F.col(f)).alias(f) for f in RAW_EVENT_FIELDS
    ]
    return F.to_json(F.struct(*fields), JSON_OPTIONS)


def keyed_json_publish(events: DataFrame) -> DataFrame:
    """``(event_seq, msg_key, msg_value)`` for events with a person_id."""
    return events.filter(F.col("person_id").isNotNull()).select(
        "event_seq", F.col("person_id").alias("msg_key"), event_json().alias("msg_value")
    )


def one_month_end(job):
    """The job with ``date_to`` one month after a real ``yyyy-MM-dd`` start."""
    start = iso_day(job["date_from"])
    new_end = F.when(start.isNotNull(), F.date_format(next_month_day(start), "yyyy-MM-dd")).otherwise(job["date_to"])
    return F.when(job.isNotNull(), job.withField("date_to", new_end))


def one_month_stints(events: DataFrame) -> DataFrame:
    """Every job element with its end rewritten to one month after its start."""
    jobs = events.select("event_seq", F.posexplode("companies").alias("_pos", "_job"))
    rewritten = one_month_end(F.col("_job"))
    return jobs.select(
        "event_seq",
        (F.col("_pos") + 1).cast("int").alias("job_pos"),
        F.col("_job.company_name").alias("company_name"),
        F.col("_job.date_from").alias("date_from"),
        rewritten["date_to"].alias("date_to"),
    )


def replay_order(events: DataFrame, seq: str = "event_seq") -> DataFrame:
    """1-based replay position by (date, person_id, seq) as text, nulls first."""
    order = [F.col("date").asc_nulls_first(), F.col("person_id").asc_nulls_first(), F.col(seq).asc()]
    placed = global_positions(events.select(seq, "date", "person_id"), order, "replay_pos")
    return placed.select(seq, "replay_pos", "date", "person_id")


def replay_messages(events: DataFrame) -> DataFrame:
    """Keyed messages in producer order with one-month job ends.

    ``replay_rank`` is the dense rank of (date, person_id), null date first.
    """
    sent = events.filter(F.col("person_id").isNotNull())
    rewritten = F.transform("companies", one_month_end)
    messages = sent.select(
        "date", "person_id", F.col("person_id").alias("msg_key"), event_json(rewritten).alias("msg_value")
    )
    order = [F.col("date").asc_nulls_first(), F.col("person_id").asc_nulls_first()]
    ranked = dense_positions(messages, ["date", "person_id"], order, "replay_rank")
    return ranked.select("replay_rank", "msg_key", "msg_value")


def first_events_by_person(events: DataFrame, n: int = 1000) -> DataFrame:
    """The first ``n`` rows ordered by person_id (null first), then event_seq."""
    return events.orderBy(F.col("person_id").asc_nulls_first(), F.col("event_seq").asc()).limit(n)
