"""How skills spread from month to month, and how people move between employers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitae.functions.dates import iso_day, next_month_day
from vitae.operators.similarity import item_sets


def skill_trends(events: DataFrame) -> DataFrame:
    """People listing each skill per month, the month before, and the change.

    A person counts once per month, by the latest event. A skill that nobody
    lists any more has one row with no people. Months without skills have none.
    """
    sets = item_sets(events).filter(F.col("kind") == "skills")
    counts = sets.select("month", F.explode("items").alias("skill")).groupBy("month", "skill").agg(F.count(F.lit(1)).alias("people"))
    following = F.date_format(next_month_day(F.to_date(F.concat("month", F.lit("-01")))), "yyyy-MM")
    none = F.lit(0).cast("long")
    both = counts.select("month", "skill", "people", none.alias("previous_people")).unionByName(
        counts.select(following.alias("month"), "skill", none.alias("people"), F.col("people").alias("previous_people"))
    )
    trends = both.groupBy("month", "skill").agg(F.sum("people").alias("people"), F.sum("previous_people").alias("previous_people"))
    return trends.join(counts.select("month").distinct(), "month", "left_semi").select(
        "*", (F.col("people") - F.col("previous_people")).alias("change")
    )


def employer_moves(docs: DataFrame) -> DataFrame:
    """How many people went from one employer to another.

    A move leads from a job to one with another employer that starts on the
    person's very next start day. Jobs without an employer or a real
    ``yyyy-MM-dd`` start are ignored.
    """
    jobs = F.transform("experiences", lambda j: F.struct(j["company_name"].alias("company"), iso_day(j["date_from"]).alias("day")))
    known = F.array_distinct(F.filter(jobs, lambda j: j["company"].isNotNull() & j["day"].isNotNull()))
    stints = docs.select("person_id", known.alias("jobs"))
    days = stints.select("person_id", "jobs", F.array_sort(F.array_distinct(F.transform("jobs", lambda j: j["day"]))).alias("days"))
    starts = days.select("person_id", "jobs", "days", F.explode("jobs").alias("job"))
    # Days are numbered from 1, so the number of a day is also the 0-based index of the next one.
    following = F.get("days", F.array_position("days", F.col("job.day")).cast("int"))
    moves = starts.select("person_id", "job", F.explode(F.filter("jobs", lambda j: j["day"] == following)).alias("new"))
    moves = moves.select("person_id", F.col("job.company").alias("from_company"), F.col("new.company").alias("to_company"))
    moves = moves.filter(F.col("from_company") != F.col("to_company")).distinct()
    return moves.groupBy("from_company", "to_company").agg(F.count(F.lit(1)).alias("people"))
