"""Declared schemas of the event feed, the stored snapshot and the reports.

Every reader applies one of these; no schema is ever inferred.
"""

from pyspark.sql import types as T

JOB = T.StructType(
    [
        T.StructField("company_name", T.StringType()),
        T.StructField("date_from", T.StringType()),
        T.StructField("date_to", T.StringType()),
    ]
)
JOBS = T.ArrayType(JOB)
STRINGS = T.ArrayType(T.StringType())

# The ten raw fields of one profile event, in their published order.
RAW_EVENT_FIELDS = (
    "person_id",
    "name",
    "skills_before",
    "skills_after",
    "new_skill",
    "date",
    "last_update",
    "profile_text",
    "current_status",
    "companies",
)
STRING_FIELDS = (
    "person_id",
    "name",
    "new_skill",
    "date",
    "last_update",
    "profile_text",
    "current_status",
)
ARRAY_FIELDS = ("skills_before", "skills_after")

RAW_EVENT = T.StructType(
    [
        T.StructField(
            f,
            JOBS if f == "companies" else STRINGS if f in ARRAY_FIELDS else T.StringType(),
        )
        for f in RAW_EVENT_FIELDS
    ]
)

# profile_events: a raw event with its source sequence number.
EVENT = T.StructType([T.StructField("event_seq", T.LongType())] + list(RAW_EVENT.fields))

# A stored per-person document.
SNAPSHOT = T.StructType(
    [
        T.StructField("person_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("profile_text", T.StringType()),
        T.StructField("current_status", T.StringType()),
        T.StructField("last_update", T.StringType()),
        T.StructField("new_skill", T.StringType()),
        T.StructField("experiences", JOBS),
        T.StructField("skills_before_list", STRINGS),
        T.StructField("skills_after_list", STRINGS),
    ]
)
SNAPSHOT_COLUMNS = tuple(f.name for f in SNAPSHOT.fields)

MESSAGE = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
        T.StructField("broker_ts", T.TimestampType()),
    ]
)

DUMP = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

STORED_REPORT = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("index_name", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

SKILL_COUNT = T.StructType([T.StructField("skill", T.StringType()), T.StructField("count", T.LongType())])
COMPANY_COUNT = T.StructType([T.StructField("company", T.StringType()), T.StructField("count", T.LongType())])
NEIGHBOUR = T.StructType(
    [T.StructField("person", T.StringType()), T.StructField("most_similar_person", T.StringType())]
)


def report_schema(period: str = "month") -> T.StructType:
    """Schema of one report document; ``period`` is ``month`` or ``year``."""
    return T.StructType(
        [
            T.StructField(period, T.StringType()),
            T.StructField("skills_people_count", T.ArrayType(SKILL_COUNT)),
            T.StructField("companies_people_count", T.ArrayType(COMPANY_COUNT)),
            T.StructField("similarity_by_company", T.ArrayType(NEIGHBOUR)),
            T.StructField("similarity_by_skills", T.ArrayType(NEIGHBOUR)),
            T.StructField(f"best_person_in_{period}_by_skills", T.StringType()),
            T.StructField(f"best_person_in_{period}_by_company", T.StringType()),
        ]
    )


MONTHLY_REPORT = report_schema("month")
YEARLY_REPORT = report_schema("year")

MONTHLY_INDEX = "people_monthly_analytics"
YEARLY_INDEX = "people_yearly_stats"

# The flat report tables; a period is a month (yyyy-MM) or a year (yyyy).
REPORT_SUMMARY = T.StructType(
    [
        T.StructField("period", T.StringType()),
        T.StructField("skills_people_count", T.ArrayType(SKILL_COUNT)),
        T.StructField("companies_people_count", T.ArrayType(COMPANY_COUNT)),
        T.StructField("best_person_by_skills", T.StringType()),
        T.StructField("best_person_by_company", T.StringType()),
    ]
)
NEIGHBOUR_EDGES = T.StructType(
    [
        T.StructField("period", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("person", T.StringType()),
        T.StructField("most_similar_person", T.StringType()),
        T.StructField("jaccard", T.DoubleType()),
    ]
)
