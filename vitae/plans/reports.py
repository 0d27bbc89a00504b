"""Period reports: top skills and employers, nearest peers and best people.

One plan computes every period at once, grouped by the period column. The
latest state of each person per period is computed once and feeds both the
similarity lists and the winners. The flat count, neighbour and winner
tables are the primary results; the nested report row is assembled from
them at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitae.functions.dates import iso_day, period_of
from vitae.functions.json import is_json_object, json_type
from vitae.operators.counts import company_occurrences, skill_occurrences, top_companies, top_k, top_skills
from vitae.operators.events import dated, latest_state
from vitae.operators.ranking import best_by_companies, best_by_skills
from vitae.operators.similarity import item_sets_of_latest, minhash_nearest
from vitae.schemas import MONTHLY_INDEX, MONTHLY_REPORT, NEIGHBOUR_EDGES, REPORT_SUMMARY, YEARLY_INDEX, report_schema
from vitae.session import materialize

REPORT_EVENT_COLUMNS = ("event_seq", "person_id", "last_update", "skills_after", "companies")


def by_month_and_year(events: DataFrame) -> DataFrame:
    """Each dated event twice, with ``period`` naming its month and its year."""
    day = iso_day("last_update")
    tagged = events.select(*REPORT_EVENT_COLUMNS, F.array(period_of(day, "month"), period_of(day, "year")).alias("_periods"))
    return tagged.filter(day.isNotNull()).select(*REPORT_EVENT_COLUMNS, F.explode("_periods").alias("period"))


def _ranked_list(ranked: DataFrame, item: str, name: str) -> DataFrame:
    entries = F.sort_array(F.collect_list(F.struct("rank", item, "count")))
    return ranked.groupBy("period").agg(
        F.transform(entries, lambda e: F.struct(e[item].alias(item), e["count"].alias("count"))).alias(name)
    )


def _summary(periods: DataFrame, skills: DataFrame, companies: DataFrame, latest: DataFrame) -> DataFrame:
    """One row for each of ``periods`` from its ranked skills and employers and its people's latest states."""
    by = ["period"]
    parts = [
        _ranked_list(skills, "skill", "skills_people_count"),
        _ranked_list(companies, "company", "companies_people_count"),
        best_by_skills(latest, by).select("period", F.col("person_id").alias("best_person_by_skills")),
        best_by_companies(latest, by).select("period", F.col("person_id").alias("best_person_by_company")),
    ]
    summary = periods.select("period").distinct()
    for part in parts:
        summary = summary.join(part, "period", "left")
    lists = {f.name: f.dataType for f in REPORT_SUMMARY.fields if f.dataType.typeName() == "array"}
    return summary.select(
        *[F.coalesce(F.col(c), F.array().cast(lists[c])).alias(c) if c in lists else c for c in REPORT_SUMMARY.fieldNames()]
    )


def _event_summary(tagged: DataFrame, latest: DataFrame, k_skills: int, k_companies: int) -> DataFrame:
    by = ["period"]
    return _summary(tagged, top_skills(tagged, by, k_skills), top_companies(tagged, by, k_companies), latest)


def _edges(latest: DataFrame) -> DataFrame:
    nearest = minhash_nearest(item_sets_of_latest(latest, ["period"]), ["period"])
    return nearest.select(*NEIGHBOUR_EDGES.fieldNames())


def report_tables(tagged: DataFrame, k_skills: int = 20, k_companies: int = 10) -> tuple[DataFrame, DataFrame]:
    """(summary, edges) of events tagged with a ``period``.

    The summary has one row per period, and no list in it grows with the number
    of people; the edges have one row per period, kind and person with a peer.
    Each person's latest state per period feeds both and is computed once.
    """
    latest = materialize(latest_state(tagged, ["period"]))
    return _event_summary(tagged, latest, k_skills, k_companies), _edges(latest)


def item_counts(tagged: DataFrame) -> DataFrame:
    """``(period, kind, item, count)``: occurrences of skills and employers, which add up across batches."""
    by = ["period"]
    kinds = [("skills", skill_occurrences(tagged, by), "skill"), ("companies", company_occurrences(tagged, by), "company")]
    found = [o.select("period", F.lit(kind).alias("kind"), F.col(item).alias("item")) for kind, o, item in kinds]
    return found[0].unionByName(found[1]).groupBy("period", "kind", "item").agg(F.count(F.lit(1)).alias("count"))


def top_items(counts: DataFrame, kind: str, item: str, k: int) -> DataFrame:
    """The ``k`` most frequent of ``item_counts`` of one kind per period, as ``(period, rank, item, count)``."""
    return top_k(counts.filter(F.col("kind") == kind).withColumnRenamed("item", item), item, "count", ["period"], k)


def report_tables_of_totals(counts: DataFrame, latest: DataFrame, k_skills: int = 20, k_companies: int = 10) -> tuple[DataFrame, DataFrame]:
    """(summary, edges) from ``item_counts`` and everyone's latest state per period, without the events."""
    skills, companies = top_items(counts, "skills", "skill", k_skills), top_items(counts, "companies", "company", k_companies)
    return _summary(latest, skills, companies, latest), _edges(latest)


def report_summary(events: DataFrame, k_skills: int = 20, k_companies: int = 10) -> DataFrame:
    """Top skills, top employers and the two best people of every month and year."""
    tagged = by_month_and_year(events)
    return _event_summary(tagged, materialize(latest_state(tagged, ["period"])), k_skills, k_companies)


def neighbour_edges(events: DataFrame) -> DataFrame:
    """Each person's most similar other person per month and year, by skills and by employers."""
    return _edges(latest_state(by_month_and_year(events), ["period"]))


def _neighbour_lists(edges: DataFrame) -> DataFrame:
    """Both similarity lists of each period from one pass, so that the peers are searched once."""

    def entries(kind):
        return F.sort_array(F.collect_list(F.when(F.col("kind") == kind, F.struct("person", "most_similar_person"))))

    return edges.groupBy("period").agg(
        entries("companies").alias("similarity_by_company"), entries("skills").alias("similarity_by_skills")
    )


def nested_report(summary: DataFrame, edges: DataFrame, grain: str) -> DataFrame:
    """Report documents of one grain, with the edges of each period as its similarity lists."""
    schema = report_schema(grain)
    report = summary.join(_neighbour_lists(edges), "period", "left")
    values = {
        grain: F.col("period"),
        f"best_person_in_{grain}_by_skills": F.col("best_person_by_skills"),
        f"best_person_in_{grain}_by_company": F.col("best_person_by_company"),
    }
    for name in ("similarity_by_company", "similarity_by_skills"):
        values[name] = F.coalesce(F.col(name), F.array().cast(schema[name].dataType))
    return report.select(*[values.get(c, F.col(c)).alias(c) for c in schema.fieldNames()])


def period_report(events: DataFrame, grain: str = "month", k_skills: int = 20, k_companies: int = 10) -> DataFrame:
    """One report row per period holding at least one dated event."""
    tagged = dated(events.select(*REPORT_EVENT_COLUMNS), grain).withColumnRenamed(grain, "period")
    return nested_report(*report_tables(tagged, k_skills, k_companies), grain)


def monthly_report(events: DataFrame, k_skills: int = 20, k_companies: int = 10) -> DataFrame:
    return period_report(events, "month", k_skills, k_companies)


def yearly_report(events: DataFrame, k_skills: int = 20, k_companies: int = 10) -> DataFrame:
    return period_report(events, "year", k_skills, k_companies)


def report_json(reports: DataFrame, period: str = "month") -> DataFrame:
    """Each report as a JSON document with every key present (nulls as null)."""
    schema = report_schema(period)
    doc = F.to_json(F.struct(*[F.col(f.name) for f in schema.fields]), {"ignoreNullFields": "false"})
    return reports.select(period, doc.alias("doc"))


def _monthly_docs(stored: DataFrame, index: str) -> DataFrame:
    """Stored documents of one index whose body is a JSON object; copies collapse."""
    docs = stored.filter(F.col("index_name") == index).dropDuplicates(["doc_id", "index_name"])
    return docs.filter(is_json_object("body"))


def _typed(value: Column, kind: T.DataType) -> Column:
    """A VARIANT value read as ``kind``, element by element; another JSON type gives null."""
    name = json_type(value)
    if isinstance(kind, T.ArrayType):
        elements = F.when(name.startswith("ARRAY"), F.try_variant_get(value, "$", "array<variant>"))
        return F.transform(elements, lambda e: _typed(e, kind.elementType))
    if isinstance(kind, T.StructType):
        fields = [_typed(F.try_variant_get(value, f"$.{f.name}", "variant"), f.dataType).alias(f.name) for f in kind.fields]
        return F.when(name.startswith("OBJECT"), F.struct(*fields))
    wanted = "STRING" if isinstance(kind, T.StringType) else "BIGINT"
    return F.when(name == wanted, F.try_variant_get(value, "$", kind.simpleString()))


def report_reload(stored: DataFrame) -> DataFrame:
    """Stored monthly report documents read back with the report schema.

    Every value is kept only if it has its declared JSON type, also inside the
    lists: a number in place of a skill gives a null skill beside its count.
    """
    docs = _monthly_docs(stored, MONTHLY_INDEX)
    parsed = docs.select("doc_id", F.from_json("body", ", ".join(f"`{f.name}` VARIANT" for f in MONTHLY_REPORT.fields)).alias("_r"))
    return parsed.select("doc_id", *[_typed(F.col(f"_r.{f.name}"), f.dataType).alias(f.name) for f in MONTHLY_REPORT.fields])


def monthly_lookup(stored: DataFrame, month=None, size=None) -> DataFrame:
    """Stored monthly documents, optionally of one month, ordered by month then doc_id."""
    docs = _monthly_docs(stored, MONTHLY_INDEX).select(
        "doc_id", F.get_json_object("body", "$.month").alias("month"), "body"
    )
    if month is not None:
        docs = docs.filter(F.col("month") == F.lit(month))
    ordered = docs.orderBy(F.col("month").asc_nulls_first(), F.col("doc_id").asc())
    return ordered if size is None else ordered.limit(size)


def _whole_number(value) -> Column:
    """The decimal digits of a whole JSON number, else null."""
    number = F.when(json_type(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.try_variant_get(value, "$", "decimal(38,9)"))
    return F.when(number == F.floor(number), number.cast("decimal(29,0)").cast("string"))


def yearly_lookup(stored: DataFrame, year=None, size=None, numbers: bool = False) -> DataFrame:
    """Stored yearly documents, optionally of one year compared as text.

    A year stored as a JSON number counts as missing unless ``numbers`` is set,
    which reads a whole number as its digits.
    """
    docs = _monthly_docs(stored, YEARLY_INDEX)
    value = F.from_json("body", "`year` VARIANT")["year"]
    text = F.when(json_type(value) == "STRING", F.variant_get(value, "$", "string"))
    docs = docs.select("doc_id", (F.coalesce(text, _whole_number(value)) if numbers else text).alias("year"), "body")
    if year is not None:
        docs = docs.filter(F.col("year") == F.lit(str(year)))
    ordered = docs.orderBy("doc_id")
    return ordered if size is None else ordered.limit(size)
