"""Occurrence counts and per-period top-k rankings of skills and employers.

Counts are occurrences, not people: a skill repeated inside one list, or a
job repeated in later events, counts each time. Aggregation is two-phase
(partial per task, final after the shuffle), so the shuffle carries at most
one row per item per task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def skill_occurrences(events: DataFrame, by=()) -> DataFrame:
    """One row per element of ``skills_after`` (null elements included)."""
    return events.select(*by, F.explode("skills_after").alias("skill"))


def company_occurrences(events: DataFrame, by=()) -> DataFrame:
    """One row per job element, carrying its ``company_name`` as ``company``."""
    jobs = events.select(*by, F.explode("companies").alias("_job"))
    return jobs.select(*by, F.col("_job.company_name").alias("company"))


def occurrence_counts(occurrences: DataFrame, item: str, by=(), name: str = "estimated_count") -> DataFrame:
    """Exact count per distinct item value; a null item forms its own group."""
    return occurrences.groupBy(*by, item).agg(F.count(F.lit(1)).alias(name))


def skill_counts(events: DataFrame, by=()) -> DataFrame:
    """``(skill, estimated_count)``: exact occurrences in ``skills_after``."""
    return occurrence_counts(skill_occurrences(events, by), "skill", by)


def company_counts(events: DataFrame, by=()) -> DataFrame:
    """``(company, estimated_count)``: exact number of job entries per employer name."""
    return occurrence_counts(company_occurrences(events, by), "company", by)


def top_k(counts: DataFrame, item: str, count: str, by=(), k: int = 20) -> DataFrame:
    """Ranks 1..k per group by count descending, then item ascending, null item last.

    Spark pushes the ``rank <= k`` limit below the shuffle, so each task
    forwards at most ``k`` rows per group.
    """
    window = Window.partitionBy(*by).orderBy(F.col(count).desc(), F.col(item).asc_nulls_last())
    ranked = counts.withColumn("rank", F.row_number().over(window))
    return ranked.filter(F.col("rank") <= k).select(*by, "rank", item, count)


def top_skills(events: DataFrame, by=(), k: int = 20) -> DataFrame:
    """The ``k`` most frequent skills per group as ``(rank, skill, count)``."""
    counts = occurrence_counts(skill_occurrences(events, by), "skill", by, "count")
    return top_k(counts, "skill", "count", by, k)


def top_companies(events: DataFrame, by=(), k: int = 10) -> DataFrame:
    """The ``k`` most frequent employers per group as ``(rank, company, count)``."""
    counts = occurrence_counts(company_occurrences(events, by), "company", by, "count")
    return top_k(counts, "company", "count", by, k)
