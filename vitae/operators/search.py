"""Search over stored person documents by employer word, skill and job period.

A job matches only when every given job condition holds for that same job,
and a matching document's ``experiences`` is narrowed to its matching jobs.
All predicates are higher-order functions over the document's arrays, so a
search is one pass over the snapshot with no shuffle until the final order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitae.functions.dates import iso_day
from vitae.functions.text import WORD_REGEX, strip_unicode, words
from vitae.operators.snapshot import as_of_date
from vitae.schemas import SNAPSHOT_COLUMNS

EPOCH = "1970-01-01"


def given(value):
    """Null or empty text means the condition is absent."""
    return None if value is None or value == "" else value


def job_elements(docs: DataFrame, *carry: str) -> DataFrame:
    """One row per element of ``experiences`` with ``job_pos`` from 1."""
    flat = docs.select("person_id", *carry, F.posexplode("experiences").alias("_pos", "_job"))
    return flat.select(
        "person_id",
        (F.col("_pos") + 1).cast("int").alias("job_pos"),
        *carry,
        F.col("_job.company_name").alias("company_name"),
        F.col("_job.date_from").alias("date_from"),
        F.col("_job.date_to").alias("date_to"),
    )


def company_words_match(name: Column, company: str) -> Column:
    """The employer name shares at least one word with the query; null names never match."""
    query = F.regexp_extract_all(F.lower(F.lit(company)), F.lit(WORD_REGEX), 0)
    return F.coalesce(F.arrays_overlap(words(name), query), F.lit(False))


def period_overlaps(start_text: Column, end_text: Column, date_from=None, date_to=None, as_of=None) -> Column:
    """Inclusive overlap of a job with [date_from or 1970-01-01, date_to or as_of]."""
    lo = F.lit(date_from or EPOCH).cast("date")
    hi = F.lit(date_to).cast("date") if date_to else as_of_date(as_of)
    start, end = iso_day(start_text), iso_day(end_text)
    return F.coalesce((start <= hi) & (end >= lo), F.lit(False))


def job_predicate(company=None, date_from=None, date_to=None, as_of=None):
    """A function of one job struct combining the given conditions, or None."""
    company, date_from, date_to = given(company), given(date_from), given(date_to)
    if company is None and date_from is None and date_to is None:
        return None

    def predicate(job: Column) -> Column:
        cond = F.lit(True)
        if company is not None:
            cond = cond & company_words_match(job["company_name"], company)
        if date_from is not None or date_to is not None:
            cond = cond & period_overlaps(job["date_from"], job["date_to"], date_from, date_to, as_of)
        return cond

    return predicate


def company_match(docs: DataFrame, company: str) -> DataFrame:
    """Stored jobs whose employer name shares a word with ``company``."""
    jobs = job_elements(docs)
    return jobs.filter(company_words_match(F.col("company_name"), company)).select(
        "person_id", "job_pos", "company_name"
    )


def period_overlap(docs: DataFrame, date_from=None, date_to=None, as_of=None) -> DataFrame:
    """Stored jobs overlapping the query period, bounds inclusive."""
    jobs = job_elements(docs)
    cond = period_overlaps(F.col("date_from"), F.col("date_to"), given(date_from), given(date_to), as_of)
    return jobs.filter(cond).select("person_id", "job_pos", "date_from", "date_to")


def narrow_experiences(docs: DataFrame, company=None, date_from=None, date_to=None, as_of=None) -> DataFrame:
    """Documents with a job meeting every condition, ``experiences`` cut to such jobs.

    Without conditions every document passes unchanged.
    """
    predicate = job_predicate(company, date_from, date_to, as_of)
    if predicate is None:
        return docs
    narrowed = docs.withColumn("experiences", F.filter("experiences", predicate))
    return narrowed.filter(F.array_size("experiences") > 0)


def matching_experiences(docs: DataFrame, company=None, date_from=None, date_to=None, as_of=None) -> DataFrame:
    return narrow_experiences(docs, company, date_from, date_to, as_of).select("person_id", "experiences")


def has_skill(skill: str, strip: bool, col: str = "skills_after_list") -> Column:
    """Some list element equals ``skill`` ignoring case, optionally after stripping it."""
    target = F.lower(F.lit(skill))

    def same(e):
        return F.lower(strip_unicode(e) if strip else e) == target

    return F.coalesce(F.exists(col, same), F.lit(False))


def skill_filter(docs: DataFrame, skill: str, strip: bool = True) -> DataFrame:
    return docs.filter(has_skill(skill, strip))


def ordered_page(df: DataFrame, key: str, size=None) -> DataFrame:
    """Rows ordered by ``key``; the first ``size`` of them when a size is given."""
    ordered = df.orderBy(F.col(key).asc_nulls_first())
    return ordered if size is None else ordered.limit(size)


def search_profiles(docs, company=None, skill=None, date_from=None, date_to=None, size=None, as_of=None) -> DataFrame:
    """Matching documents with narrowed jobs, ordered by person_id, first ``size``."""
    found = narrow_experiences(docs, company, date_from, date_to, as_of)
    if given(skill) is not None:
        found = skill_filter(found, skill, strip=True)
    return ordered_page(found.select(*SNAPSHOT_COLUMNS), "person_id", size)


def detailed_search(docs, company=None, skill=None, date_from=None, date_to=None, size=None, as_of=None) -> DataFrame:
    """One row per distinct matching job of the first ``size`` matching people.

    The skill test lower-cases stored skills without stripping them.
    ``duration`` uses 365-day years and 30-day months; a null or unreadable
    start gives a null duration.
    """
    from vitae.functions.dates import day_count_label

    found = narrow_experiences(docs, company, date_from, date_to, as_of)
    if given(skill) is not None:
        found = skill_filter(found, skill, strip=False)
    people = found.select("person_id", "name", "experiences", "skills_after_list")
    if size is not None:
        people = people.orderBy(F.col("person_id").asc_nulls_first()).limit(size)
    jobs = people.select(
        "person_id", "name", "skills_after_list", F.explode("experiences").alias("_job")
    ).select(
        "person_id",
        "name",
        F.col("_job.company_name").alias("company"),
        F.col("_job.date_from").alias("date_from"),
        F.col("_job.date_to").alias("date_to"),
        "skills_after_list",
    )
    jobs = jobs.dropDuplicates(["person_id", "company", "date_from", "date_to"])
    start = iso_day("date_from")
    end = F.coalesce(iso_day("date_to"), as_of_date(as_of))
    return jobs.select(
        "person_id",
        "name",
        "company",
        "date_from",
        "date_to",
        day_count_label(start, end).alias("duration"),
        "skills_after_list",
        F.coalesce(F.array_size("skills_after_list"), F.lit(0)).cast("int").alias("skills_count"),
    )


def company_substring(docs: DataFrame, company=None, skill=None) -> DataFrame:
    """Distinct flat jobs filtered by employer substring and exact skill, ignoring case."""
    jobs = docs.select("person_id", "name", "skills_after_list", F.explode("experiences").alias("_job")).select(
        "person_id",
        "name",
        F.col("_job.company_name").alias("company"),
        F.col("_job.date_from").alias("date_from"),
        F.col("_job.date_to").alias("date_to"),
        "skills_after_list",
    )
    jobs = jobs.dropDuplicates(["person_id", "company", "date_from", "date_to"])
    if given(company) is not None:
        jobs = jobs.filter(F.coalesce(F.lower("company").contains(F.lower(F.lit(company))), F.lit(False)))
    if given(skill) is not None:
        jobs = jobs.filter(has_skill(skill, strip=False))
    return jobs


def distinct_stints(docs: DataFrame) -> DataFrame:
    """One row per distinct stored job (person_id, company_name, date_from, date_to)."""
    jobs = job_elements(docs)
    return jobs.select("person_id", "company_name", "date_from", "date_to").distinct()


def list_profiles(docs: DataFrame, size=100) -> DataFrame:
    """A page of stored documents in person_id order."""
    return ordered_page(docs.select(*SNAPSHOT_COLUMNS), "person_id", size)
