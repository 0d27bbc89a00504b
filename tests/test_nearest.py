"""Nearest peers compared block by block, on made-up sets."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vitae.functions.hashing import minhash_signature
from vitae.operators.similarity import exact_nearest, minhash_nearest, nearest_neighbour
from vitae.operators.set_blocks import _other_blocks, best_peers, nearest_sets
from vitae.plans.reports import monthly_report

SCHEMA = "month string, kind string, person string, items array<string>"


def made_up_sets(spark, people=90):
    """Sets over few items, one of them in almost every set; a last one shares nothing, another is large."""
    rng = random.Random(5)
    sets = {f"p{i}é": {"common"} | {f"i{rng.randint(0, 12)}" for _ in range(rng.randint(0, 6))} for i in range(people)}
    sets |= {"alone": {"x"}, "large": {f"i{n}" for n in range(400)}}
    return spark.createDataFrame([(m, "skills", p, sorted(s)) for m in ("2024-01", "2024-02") for p, s in sets.items() if m < "2024-02" or len(s) > 3], SCHEMA)


@pytest.mark.parametrize("num_hashes", [0, 2])
@pytest.mark.parametrize("block_sets", [7, 8192])
def test_blocks_find_the_best_peer_of_each_set(spark, num_hashes, block_sets):
    sets = made_up_sets(spark)
    marks = minhash_signature("items", max(num_hashes, 1)).alias("marks")
    rows = [(r.month, r.person, set(r.items), r.marks) for r in sets.select("*", marks).collect()]
    expected = {}
    for month, person, items, signature in rows:
        scores = [
            (-len(items & others) / len(items | others), other)
            for m, other, others, s in rows
            if m == month and other != person and items & others and (not num_hashes or any(a == b for a, b in zip(signature, s, strict=True)))
        ]
        if scores:
            expected[month, person] = (min(scores)[1], -min(scores)[0])
    found = nearest_neighbour(nearest_sets(sets, ["month", "kind"], num_hashes, block_sets))
    assert {(r.month, r.person): (r.most_similar_person, r.jaccard) for r in found.collect()} == expected


@pytest.mark.parametrize("nearest", [exact_nearest, minhash_nearest])
def test_a_common_item_makes_no_pairs(spark, nearest):
    people = spark.range(6000).select(
        F.lit("2024-01").alias("month"), F.lit("skills").alias("kind"), F.format_string("p%04d", "id").alias("person_id"),
        F.array(F.lit("common"), F.col("id").cast("string")).alias("items"),
    )
    plan = nearest(people)._jdf.queryExecution().optimizedPlan().toString()
    assert "array_intersect" not in plan and "explode(items" not in plan
    found = nearest(people).groupBy("most_similar_person", "jaccard").count().collect()
    if nearest is exact_nearest:
        assert sorted((r.most_similar_person, r["count"]) for r in found) == [("p0000", 5999), ("p0001", 1)]
    assert all(r.jaccard == 1 / 3 for r in found)


def test_only_sets_as_good_as_the_known_peer_are_returned():
    words, sizes, marks = pa.array(list("abcdef")), np.array([2, 2], "<i4"), np.zeros((2, 0), "<i8")
    block = pa.array(["p", "q"]), words, np.array([0, 1, 2, 3], "<i4"), sizes, marks
    # a+e and a+b+c+f are worse than, and as good as, half of a+b.
    others = pa.array(["x", "y"]), words, np.array([0, 4, 0, 1, 2, 5], "<i4"), np.array([2, 4], "<i4"), marks
    for known, expected in ((0.0, [0.5, 0.2]), (0.5, [0.5, 0.0]), (0.6, [0.0, 0.0])):
        ((scores, peers),) = best_peers(block, others, False, np.full(2, known))
        assert scores.tolist() == expected
        assert known > 0.5 or peers[0].as_py() == "y"


def test_copies_of_a_block_do_not_grow_with_its_group(spark):
    columns = [F.lit(None).alias(c) for c in ("people", "words", "codes", "sizes", "marks")]
    for blocks, copies in ((3, 3), (50, 8)):
        packed = spark.range(blocks).select(F.lit("2024-01").alias("month"), F.lit(blocks).alias("blocks"), F.col("id").cast("int").alias("block"), *columns)
        assert _other_blocks(packed, ["month"]).count() == blocks * copies


def test_an_empty_table_has_no_peers(spark):
    assert exact_nearest(spark.createDataFrame([], SCHEMA.replace("person", "person_id"))).count() == 0


def test_a_report_searches_peers_once_for_both_lists(spark):
    schema = "event_seq long, person_id string, last_update string, skills_after array<string>, companies array<struct<company_name string, date_from string, date_to string>>"
    job = [("Made-up Labs", None, None)]
    people = [(1, "a", "2024-01-02", ["x"], job), (2, "b", "2024-01-03", ["x"], []), (3, "c", "2024-01-04", [], job), (4, "d", "2024-02-01", ["x"], job)]
    report = monthly_report(spark.createDataFrame(people, schema))
    assert report._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    lists = {r.month: ([tuple(e) for e in r.similarity_by_skills], [tuple(e) for e in r.similarity_by_company]) for r in report.collect()}
    assert lists == {"2024-01": ([("a", "b"), ("b", "a")], [("a", "c"), ("c", "a")]), "2024-02": ([], [])}
