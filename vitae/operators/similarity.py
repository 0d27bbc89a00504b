"""Set similarity between people: item sets, MinHash candidates, nearest peers.

Each person's latest skills (or employer names) in a period form a set.
Candidates are people sharing a MinHash value at the same position; they are
scored by exact Jaccard similarity. The nearest peer is the best-scoring
candidate, ties to the smallest person_id.

Scale notes:

* Identical sets are collapsed first. People sharing a set are each other's
  best peers (Jaccard 1), so only one representative per distinct set (its
  smallest member) is compared with others.
* Nearest peers never make a row per pair: blocks of sets meet inside tasks
  (see :mod:`vitae.operators.set_blocks`). Only ``similar_pairs`` returns pairs.
  It keeps a pair that shares several MinHash positions at the first one,
  decided inside the joined row, so no shuffle is spent on de-duplication.
* Best-peer selection is a ``min`` over ``(-score, id)`` structs: a two-phase
  aggregate with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitae.functions.hashing import NUM_HASHES, minhash_signature
from vitae.operators.events import latest_state
from vitae.operators.ordering import global_positions
from vitae.operators.set_blocks import nearest_sets
from vitae.session import materialize

KINDS = ("skills", "companies")


def _clean(items: Column) -> Column:
    """Distinct non-null items ascending by code point."""
    return F.sort_array(F.array_distinct(F.filter(items, lambda x: x.isNotNull())))


def item_sets(events: DataFrame, by=("month",)) -> DataFrame:
    """Per group, each person's latest skill set and employer-name set.

    ``kind`` is ``skills`` or ``companies``; empty sets give no row.
    """
    by = list(by)
    cols = [*by, "event_seq", "person_id", "last_update", "skills_after", "companies"]
    return item_sets_of_latest(latest_state(events.select(*cols), by), by)


def item_sets_of_latest(latest: DataFrame, by=("month",)) -> DataFrame:
    """Item sets from already-selected latest states (one row per group and person)."""
    by = list(by)
    skills = latest.select(*by, F.lit("skills").alias("kind"), "person_id", _clean(F.col("skills_after")).alias("items"))
    names = F.transform("companies", lambda j: j["company_name"])
    companies = latest.select(*by, F.lit("companies").alias("kind"), "person_id", _clean(names).alias("items"))
    return skills.unionByName(companies).filter(F.array_size("items") > 0)


def item_vocabulary(sets: DataFrame, by=("month",)) -> DataFrame:
    """Distinct items per group and kind with a dense 0-based index in code-point order.

    All items are range-sorted together and counted from the first one of their
    group, so no task has to hold a group's whole vocabulary.
    """
    keys = [*by, "kind"]
    items = sets.select(*keys, F.explode("items").alias("item")).distinct()
    placed = global_positions(items, [*keys, "item"], "_place")
    firsts = placed.groupBy(*keys).agg(F.min("_place").alias("_first"))
    return placed.join(firsts, keys).select(*keys, "item", (F.col("_place") - F.col("_first")).cast("int").alias("idx"))


def multi_hot_features(sets: DataFrame, vocabulary: DataFrame, by=("month",), common: int = 1000) -> DataFrame:
    """Each set as a binary sparse vector: vocabulary ``size`` and sorted ``indices``.

    The ``common`` most frequent items of all groups are looked up in a broadcast
    table of that many rows. Any other item occurs in at most one of ``common``
    rows, so the shuffle by item has no hot keys.
    """
    keys = [*by, "kind"]
    exploded = sets.select(*keys, "person_id", F.explode("items").alias("item"))
    counts = exploded.groupBy(*keys, "item").agg(F.count(F.lit(1)).alias("_n"))
    most = counts.orderBy(F.desc("_n"), *keys, "item").limit(common).drop("_n")
    known = vocabulary.join(F.broadcast(most), [*keys, "item"])
    looked_up = exploded.join(F.broadcast(known), [*keys, "item"], "left")
    others = looked_up.filter(F.col("idx").isNull()).drop("idx").join(vocabulary, [*keys, "item"])
    indexed = looked_up.filter(F.col("idx").isNotNull()).unionByName(others)
    indices = indexed.groupBy(*keys, "person_id").agg(F.sort_array(F.collect_list("idx")).alias("indices"))
    sizes = vocabulary.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("size"))
    return indices.join(sizes, keys).select(*keys, "person_id", "size", "indices")


def minhash_signatures(sets: DataFrame, by=("month",), num_hashes: int = NUM_HASHES) -> DataFrame:
    by = list(by)
    return sets.select(*by, "kind", "person_id", minhash_signature("items", num_hashes).alias("signature"))


def jaccard(a, b) -> Column:
    """|A ∩ B| / |A ∪ B| of two distinct, null-free arrays (one intersection, no union)."""
    shared = F.array_size(F.array_intersect(a, b))
    return (shared / (F.array_size(a) + F.array_size(b) - shared)).cast("double")


def similar_pairs(sets: DataFrame, by=("month",), num_hashes: int = NUM_HASHES) -> DataFrame:
    """All ordered candidate pairs of different people sharing a MinHash value, with Jaccard."""
    keys = [*by, "kind"]
    sig = sets.select(
        *keys, F.col("person_id").alias("person"), F.col("items"), minhash_signature("items", num_hashes).alias("sig")
    )
    left = sig.select("*", F.posexplode("sig").alias("pos", "h"))
    right = left.select(
        *keys, "pos", "h", F.col("person").alias("other"), F.col("items").alias("other_items"), F.col("sig").alias("other_sig")
    )
    joined = left.join(right, [*keys, "pos", "h"]).filter(F.col("person") != F.col("other"))
    first_shared = F.array_position(F.zip_with("sig", "other_sig", lambda x, y: x == y), True) - 1
    return joined.filter(F.col("pos") == first_shared).select(
        *keys, "person", "other", jaccard("items", "other_items").alias("jaccard")
    )


def nearest_neighbour(pairs: DataFrame, by=("month",)) -> DataFrame:
    """Per (group, kind, person), the best-scoring other person; ties to the smallest id."""
    by = list(by)
    best = F.min(F.struct((-F.col("jaccard")).alias("neg"), F.col("other"))).alias("_best")
    return pairs.groupBy(*by, "kind", "person").agg(best).select(
        *by,
        "kind",
        "person",
        F.col("_best.other").alias("most_similar_person"),
        (-F.col("_best.neg")).alias("jaccard"),
    )


def _nearest_via_sets(sets: DataFrame, by, num_hashes: int = 0) -> DataFrame:
    """Nearest peers computed on distinct sets, then spread back to every person.

    With ``num_hashes``, only sets sharing a MinHash value at one position are peers.
    """
    keys = [*by, "kind"]
    sets = materialize(sets)
    # The two smallest members of each distinct set; the limit is applied
    # before the shuffle, so a very common set forwards two rows per task.
    ranked = sets.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(*keys, "items").orderBy("person_id"))
    ).filter(F.col("_rn") <= 2)
    heads = ranked.groupBy(*keys, "items").agg(
        F.min("person_id").alias("rep"),
        F.max("person_id").alias("second"),
        F.count(F.lit(1)).alias("_n"),
    )
    reps = heads.select(*keys, F.col("rep").alias("person"), "items")
    best = nearest_neighbour(nearest_sets(reps, keys, num_hashes), by).select(
        *keys, F.col("person").alias("rep"), F.col("most_similar_person").alias("rep_best"), F.col("jaccard").alias("rep_score")
    )
    people = sets.join(heads, [*keys, "items"]).join(best, [*keys, "rep"], "left")
    shared_set = F.col("_n") >= 2
    neighbour = F.when(shared_set, F.when(F.col("person_id") == F.col("rep"), F.col("second")).otherwise(F.col("rep"))).otherwise(
        F.col("rep_best")
    )
    score = F.when(shared_set, F.lit(1.0)).otherwise(F.col("rep_score"))
    return people.select(
        *keys, F.col("person_id").alias("person"), neighbour.alias("most_similar_person"), score.alias("jaccard")
    ).filter(F.col("most_similar_person").isNotNull())


def minhash_nearest(sets: DataFrame, by=("month",), num_hashes: int = NUM_HASHES) -> DataFrame:
    """Best MinHash candidate per person: equals ``nearest_neighbour(similar_pairs(...))``."""
    return _nearest_via_sets(sets, list(by), num_hashes)


def exact_nearest(sets: DataFrame, by=("month",)) -> DataFrame:
    """Truly most similar peer per person among those sharing at least one item."""
    return _nearest_via_sets(sets, list(by))


def similar_by(events: DataFrame, kind: str, by=("month",), num_hashes: int = NUM_HASHES) -> DataFrame:
    """``(group, person, most_similar_person)`` for one kind through MinHash candidates."""
    by = list(by)
    sets = item_sets(events, by).filter(F.col("kind") == kind)
    nearest = minhash_nearest(sets, by, num_hashes)
    return nearest.select(*by, "person", "most_similar_person")


def exact_nearest_by(events: DataFrame, kind: str, by=("month",)) -> DataFrame:
    by = list(by)
    sets = item_sets(events, by).filter(F.col("kind") == kind)
    return exact_nearest(sets, by).select(*by, "person", "most_similar_person", "jaccard")


def approx_nearest_by(events: DataFrame, kind: str, by=("month",), num_hashes: int = 20) -> DataFrame:
    """A near-best peer with its exact Jaccard, from MinHash candidates only.

    Twenty hash positions (the report uses five) give, on the sample tables,
    about 98% of people a candidate and over 96% of them their best possible
    score.
    """
    by = list(by)
    sets = item_sets(events, by).filter(F.col("kind") == kind)
    return minhash_nearest(sets, by, num_hashes).select(*by, "person", "most_similar_person", "jaccard")
