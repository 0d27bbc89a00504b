"""Topic records and export files: typing, rejects and quarantine."""

from pyspark.sql import functions as F

from vitae.plans import jobs
from vitae.schemas import DUMP, EVENT, MESSAGE, RAW_EVENT
from vitae.operators.publish import keyed_json_publish
from vitae.sources import dumps

# Records below are made up for the test, including deliberately broken JSON.
RECORDS = [
    (0, '{"person_id": "p1", "name": "A", "skills_after": ["x", "y"], "last_update": "2023-01-05", "extra": 1}'),
    (1, '{"person_id": 42, "name": "B"}'),
    (2, '{"name": "C"}'),
    (3, '{"person_id": null}'),
    (4, '{"person_id": "p2", "skills_after": "x, y", "last_update": "2023-02-30"}'),
    (5, '{"person_id": "p3", "last_update"'),
    (6, "[]"),
    (7, "42"),
    (8, None),
    (9, '{\n  "person_id": " p4 ",\n  "last_update": "2023-01-05 "\n}'),
]


def _messages(spark):
    rows = [(off, 0, None, value, None) for off, value in RECORDS]
    rows.append((0, 0, None, RECORDS[0][1], None))  # a redelivered copy
    return spark.createDataFrame(rows, MESSAGE)


def test_dump_scan_quarantines_unreadable_files(spark):
    # Export bodies made up for the test; two are deliberately unreadable.
    bodies = [
        ("a.json", '﻿  [{"person_id": "p1", "date": "2023-01-01"}, 5, {"person_id": 7}]\n'),
        ("b.json", '[{"person_id": "p2"}'),
        ("c.json", '{"person_id": "p3"}\n{"person_id": "p4"}'),
        ("d.json", "[]"),
    ]
    df = spark.createDataFrame([(f, None, b) for f, b in bodies], DUMP)
    events, quarantine = dumps.scan_dumps(df)
    assert sorted(r.file_name for r in quarantine.collect()) == ["b.json", "c.json"]
    rows = sorted((r.file_name, r.pos, r.person_id) for r in events.collect())
    assert rows == [("a.json", 0, "p1"), ("a.json", 2, None)]


def test_publish_round_trip(spark, data_root):
    events = spark.read.parquet(f"{data_root}/odd/profile_events.parquet")
    published = keyed_json_publish(events)
    back = published.select("event_seq", F.from_json("msg_value", RAW_EVENT).alias("e")).select("event_seq", "e.*")
    original = events.filter(F.col("person_id").isNotNull()).select(*[f.name for f in EVENT.fields])
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_only_one_whole_json_object_is_an_event(spark):
    from vitae.functions.json import is_json_object, typed_event_columns, variant_fields

    # Deliberately broken texts, made up for this test.
    texts = ['{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "{'a':1}", "[]", "null", "", None, "{}", ' {"a":1} ']
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    assert {r.i for r in df.where(is_json_object("t")).collect()} == {8, 9}
    wrong = '{"skills_after":["x",42],"companies":[{"company_name":5,"date_from":"2020-01-01"}]}'
    typed = spark.createDataFrame([(wrong,)], "t string").select(variant_fields("t").alias("v")).select(*typed_event_columns("v")).first()
    assert typed.skills_after == ["x", None]
    assert tuple(typed.companies[0]) == (None, "2020-01-01", None)


def test_export_file_holds_exactly_one_array(spark):
    from vitae.sources.dumps import scan_dumps

    files = [("a", '[{"person_id":"x"}] [1]'), ("b", "[]"), ("c", '﻿ [{"person_id":"x"},3]'), ("d", '{"x":[]}'), ("e", ""), ("f", "[1]")]
    events, unreadable = scan_dumps(spark.createDataFrame(files, "file_name string, body string"))
    assert [(r.file_name, r.pos) for r in events.collect()] == [("c", 0)]
    assert {r.file_name for r in unreadable.collect()} == {"a", "d", "e"}


def test_batch_report_parses_export_files_once(spark, tmp_path):
    # Made-up export: one file with one event, one unreadable file.
    body = '[{"person_id": "p", "last_update": "2024-01-02", "skills_after": ["go"], "companies": []}]'
    rows = spark.createDataFrame([("a.json", body), ("b.json", "{")], "file_name string, body string")
    rows.withColumn("exported_at", F.current_timestamp()).write.parquet(str(tmp_path / "profile_dumps.parquet"))
    report = jobs.batch_monthly_report_job(spark, str(tmp_path))
    assert "parse_json" not in report._jdf.queryExecution().optimizedPlan().toString()
    assert [(r.month, r.best_person_in_month_by_skills) for r in report.collect()] == [("2024-01", "p")]
