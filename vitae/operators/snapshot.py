"""From events to person versions and one current document per person.

The pipeline is: flatten jobs, normalise job dates, drop repeated job rows,
merge rows into versions per (person, descriptive fields, day), then keep
each person's newest version. Every step is an aggregate with map-side
combining; none sorts a whole person's history on one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitae.functions.dates import iso_day, job_day
from vitae.operators.events import explode_companies
from vitae.schemas import SNAPSHOT_COLUMNS

DEDUP_KEY = ("person_id", "company_name", "date_from", "date_to", "new_skill", "_day")
VERSION_KEY = ("person_id", "name", "profile_text", "current_status", "last_update")
DEDUP_COLUMNS = (
    "event_seq",
    "job_pos",
    "person_id",
    "name",
    "profile_text",
    "current_status",
    "last_update",
    "new_skill",
    "company_name",
    "date_from",
    "date_to",
    "skills_before",
    "skills_after",
)
VERSION_COLUMNS = (
    "person_id",
    "name",
    "profile_text",
    "current_status",
    "last_update",
    "event_seq",
    "new_skill",
    "experiences",
    "skills_before_list",
    "skills_after_list",
)


def as_of_date(as_of=None):
    """The as-of day as a DATE literal; today when not given."""
    if as_of is None:
        as_of = dt.date.today()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def iso_text(day):
    return F.date_format(day, "yyyy-MM-dd")


def normalize_experiences(stints: DataFrame, as_of=None) -> DataFrame:
    """Job rows with ISO dates; an open or unreadable end becomes ``as_of``.

    Rows without a job (``job_pos`` null) are dropped. An end before its
    start is kept.
    """
    jobs = stints.filter(F.col("job_pos").isNotNull())
    return jobs.select(
        "event_seq",
        "job_pos",
        "person_id",
        "company_name",
        iso_text(job_day("date_from")).alias("date_from"),
        iso_text(F.coalesce(job_day("date_to"), as_of_date(as_of))).alias("date_to"),
    )


def stint_rows(df: DataFrame) -> DataFrame:
    """Flat job rows from nested events (``companies``) or from flat job rows.

    Raises ``ValueError`` naming the missing columns when neither shape is present.
    """
    if "companies" in df.columns:
        return explode_companies(df)
    if "company_name" in df.columns:
        flat = df if "job_pos" in df.columns else df.withColumn("job_pos", F.lit(None).cast("int"))
        for col in ("date_from", "date_to"):
            if col not in flat.columns:
                raise ValueError(f"flat job rows need column {col!r}")
        return flat
    raise ValueError("input has neither a 'companies' column nor a 'company_name' column")


def dedup_stint_events(stints: DataFrame, as_of=None) -> DataFrame:
    """One row per (person, normalised job, new skill, day): the lowest (event_seq, job_pos).

    A job whose three raw fields are all null counts as no job. ``last_update``
    becomes the strict day as ``yyyy-MM-dd`` or null.
    """
    has_job = ~(F.col("company_name").isNull() & F.col("date_from").isNull() & F.col("date_to").isNull())
    rows = stints.select(
        "event_seq",
        "job_pos",
        "person_id",
        "name",
        "profile_text",
        "current_status",
        iso_text(iso_day("last_update")).alias("last_update"),
        "new_skill",
        F.when(has_job, F.col("company_name")).alias("company_name"),
        F.when(has_job, iso_text(job_day("date_from"))).alias("date_from"),
        F.when(has_job, iso_text(F.coalesce(job_day("date_to"), as_of_date(as_of)))).alias("date_to"),
        "skills_before",
        "skills_after",
    ).withColumn("_day", F.col("last_update"))
    first = F.min_by(F.struct(*[F.col(c) for c in DEDUP_COLUMNS]), F.struct("event_seq", "job_pos"))
    return rows.groupBy(*DEDUP_KEY).agg(first.alias("_row")).select("_row.*")


def merge_versions(deduped: DataFrame) -> DataFrame:
    """Merge de-duplicated job rows into person versions.

    One row per (person_id, name, profile_text, current_status, day), nulls
    equal. ``experiences`` is the sorted set of distinct jobs (``[]`` without
    jobs); each skill list comes from the group's lowest-``event_seq`` row
    where it is not null.
    """
    job = F.when(
        F.col("date_to").isNotNull() | F.col("company_name").isNotNull() | F.col("date_from").isNotNull(),
        F.struct("company_name", "date_from", "date_to"),
    )

    def first_present(col):
        return F.min_by(col, F.when(F.col(col).isNotNull(), F.col("event_seq")))

    return deduped.groupBy(*VERSION_KEY).agg(
        F.max("event_seq").alias("event_seq"),
        F.max("new_skill").alias("new_skill"),
        F.sort_array(F.collect_set(job)).alias("experiences"),
        first_present("skills_before").alias("skills_before_list"),
        first_present("skills_after").alias("skills_after_list"),
    ).select(*VERSION_COLUMNS)


def merge_person_versions(df: DataFrame, as_of=None) -> DataFrame:
    """Person versions from nested events or flat job rows; both shapes agree."""
    return merge_versions(dedup_stint_events(stint_rows(df), as_of))


def person_snapshot(versions: DataFrame) -> DataFrame:
    """One document per non-null person: the newest day (null last), then newest event."""
    key = F.struct(F.col("last_update").isNotNull(), F.col("last_update"), F.col("event_seq"))
    doc = F.struct(*[F.col(c) for c in SNAPSHOT_COLUMNS])
    return (
        versions.filter(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(F.max_by(doc, key).alias("_doc"))
        .select("_doc.*")
    )


def newest_documents(docs: DataFrame) -> DataFrame:
    """One stored document per person: the newest by ``last_update``, one without a day last."""
    doc = F.struct(*[F.col(c) for c in SNAPSHOT_COLUMNS])
    return docs.groupBy("person_id").agg(F.max_by(doc, F.struct(F.col("last_update").isNotNull(), "last_update")).alias("_doc")).select("_doc.*")


def snapshot_from_events(events: DataFrame, as_of=None) -> DataFrame:
    """Current documents straight from events."""
    return person_snapshot(merge_person_versions(events.filter(F.col("person_id").isNotNull()), as_of))


def newest_day_events(log: DataFrame, key=("topic_partition", "msg_offset")) -> DataFrame:
    """The logged events of each person's newest day, copies of a record once.

    A person without dated events keeps them all. A snapshot of the result
    equals one of the whole log, also after more events are added to both,
    because only events of one day can merge into a version.
    """
    day = iso_day("last_update")
    newest = log.groupBy("person_id").agg(F.max(day).alias("_newest"))
    kept = log.join(newest, "person_id").filter(day.eqNullSafe(F.col("_newest")))
    return kept.dropDuplicates(list(key)).select(*log.columns)


def ordered_events(archived: DataFrame, logged: DataFrame) -> DataFrame:
    """Archived and logged events together, with one ``event_seq`` that puts the archive first.

    Archived events are ordered by ``(file_name, pos)``, logged ones by
    ``(msg_offset, topic_partition)``, each record once.
    """
    columns = [c for c in archived.columns if c in logged.columns]

    def placed(df, source, name, first, second):
        place = F.struct(
            F.lit(source).alias("source"), name.alias("file_name"), F.col(first).cast("long").alias("first"), F.col(second).cast("long").alias("second")
        )
        return df.select(place.alias("event_seq"), *columns)

    old = placed(archived, 0, F.col("file_name"), "pos", "pos")
    new = placed(logged.dropDuplicates(["topic_partition", "msg_offset"]), 1, F.lit(""), "msg_offset", "topic_partition")
    return old.unionByName(new)
