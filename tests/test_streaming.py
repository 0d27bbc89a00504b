"""Streams equal the batch result for any split of the input, across a restart."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from vitae.operators.counts import top_skills
from vitae.operators.events import dated
from vitae.operators.snapshot import newest_day_events, snapshot_from_events
from vitae.plans import jobs
from vitae.plans.reports import monthly_report, neighbour_edges, report_summary

AS_OF = dt.date(2024, 6, 30)


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def split_topic(spark, data_root, tmp_path_factory):
    """The odd message table cut into three files by offset, with copies in two of them."""
    messages = spark.read.parquet(os.path.join(data_root, "odd", "profile_messages.parquet"))
    bounds = messages.approxQuantile("msg_offset", [0.4, 0.8], 0.0)
    root = tmp_path_factory.mktemp("topic")
    parts = [
        messages.filter(F.col("msg_offset") < bounds[0]),
        messages.filter((F.col("msg_offset") >= bounds[0]) & (F.col("msg_offset") < bounds[1])),
        messages.filter(F.col("msg_offset") >= bounds[1]).unionByName(messages.limit(25)),
    ]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(str(root / f"part{i}"))
    return messages, root


def _stage(spark, root, upto, target):
    """Copy the first ``upto`` part files into the stream's input folder."""
    for i in range(upto):
        name = target / f"part{i}.parquet"
        if not name.exists():
            src = next(p for p in (root / f"part{i}").iterdir() if p.suffix == ".parquet")
            name.write_bytes(src.read_bytes())


@pytest.mark.parametrize("files", [1, 3])
def test_topic_table_may_be_a_file_or_a_folder_of_files(spark, tmp_path, files):
    # Made-up records.
    rows = spark.range(6).select(
        F.col("id").alias("msg_offset"), F.lit(0).alias("topic_partition"), F.lit("k").alias("msg_key"),
        F.concat(F.lit("v"), "id").alias("msg_value"), F.current_timestamp().alias("broker_ts"),
    )
    table = tmp_path / "data" / "profile_messages.parquet"
    written = table if files > 1 else tmp_path / "written"
    rows.repartition(files).write.parquet(str(written))
    if files == 1:
        table.parent.mkdir()
        table.write_bytes(next(written.glob("*.parquet")).read_bytes())
    values = jobs.stream_source_job(spark, str(tmp_path / "data"))
    assert sorted(r.json_str for r in values.collect()) == [f"v{i}" for i in range(6)]
