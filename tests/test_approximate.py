"""Approximate operators measured against exact results on the sample tables."""

import os

from pyspark.sql import functions as F

from vitae.operators import counts
from vitae.operators.sketch import count_min_estimates
from vitae.plans import jobs


def test_count_min_never_undercounts(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    exact = jobs.skill_counts_job(spark, data_dir).filter(F.col("skill").isNotNull())
    estimate = jobs.cms_skill_counts_job(spark, data_dir)
    total = exact.agg(F.sum("estimated_count")).collect()[0][0]
    joined = exact.join(estimate.withColumnRenamed("estimated_count", "e"), "skill", "full_outer")
    rows = joined.collect()
    assert all(r.estimated_count is not None and r.e is not None for r in rows)
    assert all(r.e >= r.estimated_count for r in rows)
    within = sum(r.e <= r.estimated_count + 0.001 * total for r in rows)
    assert within >= 0.99 * len(rows)


def test_count_min_ignores_partitioning(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    events = spark.read.parquet(f"{data_dir}/profile_events.parquet")
    one = count_min_estimates(counts.skill_occurrences(events), "skill")
    many = count_min_estimates(counts.skill_occurrences(events.repartition(7)), "skill")
    assert one.exceptAll(many).count() == 0


def test_approximate_nearest_recall(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    for kind in ("skills", "companies"):
        exact = getattr(jobs, f"exact_nearest_by_{kind}_job")(spark, data_dir)
        approx = getattr(jobs, f"approx_nearest_by_{kind}_job")(spark, data_dir)
        exact_rows = exact.count()
        approx_rows = approx.collect()
        best = {(r.month, r.person): r.jaccard for r in exact.collect()}
        assert len(approx_rows) >= 0.95 * exact_rows
        assert all((r.month, r.person) in best for r in approx_rows)
        at_best = sum(abs(r.jaccard - best[(r.month, r.person)]) < 1e-12 for r in approx_rows)
        assert at_best >= 0.90 * len(approx_rows)
        assert all(r.person != r.most_similar_person for r in approx_rows)
