"""Mixing document sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, repeated up to a
limit. A document's virtual finish time is the number of its source's words
up to its end, divided by the source's target. Sorting all queues by finish
time interleaves the sources in proportion to their targets, and cutting that
order at the word budget gives the mix. Everything is built-in DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitae.llm.tables import running_totals, written

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sized: DataFrame, weights: tuple[int, ...], repeats: int) -> DataFrame:
    """``source, source_size, source_end, target`` for each source of ``sized``.

    Sources in name order (code points, null last) take ``weights`` in turn
    and share the words of all documents by weight. No target exceeds
    ``repeats`` times its source's words; the other sources share the excess.
    With the sources ordered by the level at which they fill up, the common
    level is the greatest that any prefix of full sources leaves to the rest.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = running_totals(
        sources, [F.col("source").asc_nulls_last()], {"place": F.lit(1), "source_end": F.col("source_size")}, "sources"
    )
    turn = F.array(*map(F.lit, weights))
    weighted = ranked.withColumn("weight", F.element_at(turn, ((F.col("place") - 1) % len(weights) + 1).cast("int")))
    weighted = weighted.withColumn("cap", F.col("source_size") * repeats)
    filling = written(
        running_totals(
            weighted, [F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()],
            {"caps": F.col("cap"), "weights": F.col("weight")}, "source-levels",
        ),
        "filling",
    )
    total = filling.agg(F.sum("source_size").alias("words"), F.sum("weight").alias("weight")).first()
    words, weight = total.words or 0, total.weight or 1
    left = (F.lit(words) - F.col("caps") + F.col("cap")) / (F.lit(weight) - F.col("weights") + F.col("weight"))
    level = filling.agg(F.max(left).alias("level")).first().level or 0.0
    target = F.least(F.col("cap").cast("double"), F.col("weight") * F.lit(float(level)))
    return filling.select("source", "source_size", "source_end", target.alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), repeats: int = 3, seed: int = 7) -> DataFrame:
    """One row per document: ``doc_id, source, size, source_size, target, copies, taken``.

    ``size`` is the text's number of words (0 for null), ``copies`` how often
    the mix takes the document (0 to ``repeats``) and ``taken`` the words that
    makes. The mix holds as many words as all documents. The shuffle depends
    on ``seed`` and the ids only, so reruns agree. Null ids and sources are
    values like others; rows that repeat an id queue one behind the other. An
    empty table gives no rows, and other columns are ignored.
    """
    size = F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(WORD)).cast("long")
    sized = written(docs.select("doc_id", "source", size.alias("size")), "sizes")
    targets = written(source_targets(sized, weights, repeats), "targets")
    shuffled = [F.col("source").asc_nulls_last(), F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id"), F.col("size")]
    lined = running_totals(sized, shuffled, {"upto": F.col("size")}, "queues").alias("d")
    queued = lined.join(targets.alias("t"), F.expr("d.source <=> t.source")).select(
        "doc_id", "d.source", "size", "source_size", "target",
        (F.col("upto") - F.col("source_end") + F.col("source_size")).alias("upto"),
    )
    queued = written(queued, "queued")

    def finish(nth):
        return F.when(F.col("target") > 0, (nth * F.col("source_size") + F.col("upto")) / F.col("target"))

    passes = queued.select("doc_id", "size", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("nth"), "source_size", "upto", "target")
    passes = passes.select("doc_id", "size", finish(F.col("nth")).alias("finish")).where("finish is not null")
    order = running_totals(passes, [F.col("finish"), F.col("doc_id"), F.col("size")], {"words": F.col("size")}, "mix-order")
    budget = targets.agg(F.sum("source_size")).first()[0] or 0
    last = order.where(F.col("words") <= budget).agg(F.max("finish")).first()[0]
    last = F.lit(-1.0 if last is None else last)
    copies = sum((F.coalesce(finish(F.lit(n)) <= last, F.lit(False)).cast("int") for n in range(repeats)), F.lit(0))
    return queued.withColumn("copies", copies).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )
