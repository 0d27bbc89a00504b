"""How filters interact: what each one removes, in every order they can be applied in.

What an order removes at a step depends only on the set of filters applied
before it, and a document only matters by the set of filters it fails. So
documents are counted by that set, and the counts are read off along the edges
of the lattice of filter sets: an edge applies one more filter. The number of
orders that reach an edge's lower set, times the number that leave its upper
set, is the number of orders that pass the edge. That weighs its removals in the
filter's total over all orders, and each order's steps are read from the edges
that it passes.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitae.llm.tables import written

SPACE = r"[\x20\x09-\x0D]+"
COUNTS = ("documents", "good", "toxic")


def text_failures(text: Column) -> dict[str, Column]:
    """The filters on a text alone: A few words, B repeated words, C capitals, D symbols. True fails."""
    words = F.array_remove(F.split(text, SPACE), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of each source by the filters they fail: ``(part, fails, documents, good, toxic)``.

    ``fails`` has one bit for each filter, A's being the lowest; filter E fails a
    text that a smaller ``doc_id`` has too. A missing text counts as empty, a
    missing source as an empty one. Rows without an id come after all others, so
    they never make another row fail E; rows that repeat the smallest id of a text
    all pass it. A document is ``good`` or ``toxic`` if any label of its id says so.
    Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    own = text_failures(text)
    fails = sum((F.when(failed, 1 << k).otherwise(0) for k, failed in enumerate(own.values())), F.lit(0))
    repeated = 1 << len(own)
    marks = labels.groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic")
    )
    judged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), fails.cast("int").alias("fails"), F.unhex(F.sha2(text, 256)).alias("digest"))
    judged = written(judged.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]), "judged-documents")
    # Every document counts as a repeat at first. The first of each text is then moved. Its rank is
    # cut to 1 before the shuffle, so a text with many copies sends one row from each task.
    place = F.rank().over(Window.partitionBy("digest").orderBy(F.col("doc_id").asc_nulls_last()))
    first = judged.withColumn("place", place).where("place = 1")
    moved = first.select("part", "good", "toxic", F.explode(F.array(F.struct("fails", F.lit(1).alias("n")), F.struct((F.col("fails") + repeated).alias("fails"), F.lit(-1).alias("n")))).alias("to"))
    counted = judged.select("part", "good", "toxic", (F.col("fails") + repeated).alias("fails"), F.lit(1).alias("n"))
    counted = counted.unionByName(moved.select("part", "good", "toxic", "to.*"))
    sums = {"documents": F.sum("n"), "good": F.sum(F.col("n") * F.col("good")), "toxic": F.sum(F.col("n") * F.col("toxic"))}
    return counted.groupBy("part", "fails").agg(*[total.alias(name) for name, total in sums.items()])


def lattice_edges(filters: int) -> list[tuple[int, int, int]]:
    """``(applied, added, orders)``: how many orders apply the filter ``added`` right after the set ``applied``."""
    sets, bits = range(1 << filters), [1 << k for k in range(filters)]
    reaching, leaving = {0: 1}, {sets[-1]: 1}
    for state in sets[1:]:
        reaching[state] = sum(reaching[state - bit] for bit in bits if state & bit)
    for state in reversed(sets[:-1]):
        leaving[state] = sum(leaving[state + bit] for bit in bits if not state & bit)
    return [(s, bit, reaching[s] * leaving[s + bit]) for s in sets for bit in bits if not s & bit]


def audit_orders(counts: DataFrame, names: str) -> DataFrame:
    """Every step of every order of the filters ``names``, for each part of ``failure_counts``.

    ``kept`` and ``removed`` count documents after and at the step; ``redundant``
    ones fail its filter but went earlier; ``unique_fails`` fail no other filter.
    ``shapley`` sums the filter's removals over all orders. The work grows with the
    parts and with the factorial of the filters, not with the documents. No counts
    give no rows.
    """
    passed = F.explode(F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in zip(("applied", "added", "orders"), edge)]) for edge in lattice_edges(len(names))]))
    edges = counts.select("*", passed.alias("edge")).select("part", "fails", *COUNTS, "edge.*")
    left, failing = F.expr("fails & applied") == 0, F.expr("fails & added") != 0

    def total(name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(name)).otherwise(0))

    edges = edges.groupBy("part", "applied", "added", "orders").agg(
        total("documents", left & ~failing).alias("kept"),
        total("documents", left & failing).alias("removed"),
        total("documents", ~left & failing).alias("redundant"),
        total("documents", F.col("fails") == F.col("added")).alias("unique_fails"),
        total("good", left & failing).alias("good_lost"),
        total("toxic", left & failing).alias("toxic_lost"),
    )
    edges = edges.withColumn("shapley", F.sum(F.col("orders") * F.col("removed")).over(Window.partitionBy("part", "added")))
    bit = {name: 1 << k for k, name in enumerate(names)}
    steps = [("".join(order), k + 1, sum(bit[n] for n in order[:k]), bit[name]) for order in permutations(names) for k, name in enumerate(order)]
    steps = counts.sparkSession.createDataFrame(steps, "filter_order string, step int, applied int, added int")
    # As many rows as the filters have orders and steps, whatever the input.
    found = edges.join(F.broadcast(steps), ["applied", "added"])
    return found.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of the filters A to E over the whole texts of ``docs``, by source."""
    return audit_orders(failure_counts(docs, labels), "ABCDE")
