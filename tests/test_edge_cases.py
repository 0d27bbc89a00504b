"""Merge, ranking, similarity, search and tenure rules on a hand-sized table."""

import pytest
from pyspark.sql import functions as F

from fixtures import AS_OF, edge_events
from vitae.operators import counts, events, publish, search, similarity, snapshot, tenure
from vitae.plans import reports


@pytest.fixture(scope="module")
def ev(spark):
    return edge_events(spark)


@pytest.fixture(scope="module")
def docs(ev):
    return snapshot.snapshot_from_events(ev, AS_OF)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_explode_keeps_events_without_jobs(ev):
    flat = events.explode_companies(ev)
    assert flat.count() == 9
    assert flat.filter(F.col("job_pos").isNull()).count() == 2


def test_monthly_counts(ev):
    dated = events.dated(ev)
    skills = counts.skill_counts(dated, ["month"]).filter("month = '2023-01'")
    assert as_dict(skills, "skill", "estimated_count") == {"Go": 5, "SQL": 3, "Spark": 2}
    firms = counts.company_counts(dated, ["month"]).filter("month = '2023-01'")
    assert as_dict(firms, "company", "estimated_count") == {"Acme Labs": 2, "Globex": 2, "Initech": 2}


def test_versions_and_snapshot(ev, docs):
    versions = snapshot.merge_person_versions(ev, AS_OF)
    assert versions.count() == 7
    assert docs.count() == 6
    empty = {r.person_id for r in docs.collect() if r.experiences == []}
    assert empty == {"p4", "p6"}


def test_flat_and_nested_shapes_agree(ev):
    nested = snapshot.merge_person_versions(ev, AS_OF)
    flat = snapshot.merge_person_versions(events.explode_companies(ev), AS_OF)
    assert sorted(map(repr, nested.collect())) == sorted(map(repr, flat.collect()))


def test_missing_job_shape_is_rejected(ev):
    with pytest.raises(ValueError, match="companies"):
        snapshot.merge_person_versions(ev.drop("companies"), AS_OF)


@pytest.mark.parametrize(
    "kind,expected",
    [
        ("skills", {"p1": ("p2", 2 / 3), "p2": ("p1", 2 / 3), "p3": ("p2", 1 / 3)}),
        ("companies", {"p1": ("p2", 1 / 2), "p2": ("p1", 1 / 2)}),
    ],
)
def test_exact_nearest(ev, kind, expected):
    found = similarity.exact_nearest_by(events.dated(ev), kind, ["month"]).filter("month = '2023-01'")
    got = {r.person: (r.most_similar_person, pytest.approx(r.jaccard)) for r in found.collect()}
    assert got == expected


def test_identical_sets_pick_each_other(spark):
    from vitae.schemas import EVENT

    rows = [
        {"event_seq": i, "person_id": p, "last_update": "2023-03-01", "skills_after": s, "companies": None}
        for i, (p, s) in enumerate([("a", ["x", "y"]), ("b", ["x", "y"]), ("c", ["x", "y"]), ("d", ["x", "z"])])
    ]
    ev = spark.createDataFrame(rows, EVENT)
    nearest = similarity.similar_by(events.dated(ev), "skills", ["month"])
    got = as_dict(nearest, "person", "most_similar_person")
    assert got == {"a": "b", "b": "a", "c": "a", "d": "a"}


def test_company_word_search(docs):
    found = search.search_profiles(docs, company="acme", size=None, as_of=AS_OF)
    rows = {r.person_id: [j.company_name for j in r.experiences] for r in found.collect()}
    assert rows == {"p1": ["Acme Labs"], "p5": ["Acme Corp"]}


def test_conditions_must_hold_on_one_job(docs):
    found = search.search_profiles(docs, company="acme", date_from="2021-01-01", date_to="2021-12-31", size=None, as_of=AS_OF)
    assert found.count() == 0


def test_period_bounds_are_inclusive(docs):
    found = search.search_profiles(docs, date_from="2023-01-01", date_to="2023-01-01", size=None, as_of=AS_OF)
    assert {r.person_id for r in found.collect()} == {"p1", "p2"}


def test_skill_search_strips_only_in_profile_search(docs):
    profiles = search.search_profiles(docs, skill="SPARK", size=None, as_of=AS_OF)
    assert {r.person_id for r in profiles.collect()} == {"p1", "p2", "p5"}
    detailed = search.detailed_search(docs, skill="SPARK", size=None, as_of=AS_OF)
    assert {r.person_id for r in detailed.collect()} == {"p1", "p2"}


def test_work_duration(docs):
    got = {r.person_id: (r.total_months, r.duration) for r in tenure.work_duration(docs, AS_OF).collect()}
    assert got == {
        "p1": (51, "4y 3m 29d"),
        "p2": (12, "1y 0m 0d"),
        "p3": (1, "0y 1m 0d"),
        "p5": (1, "0y 1m 0d"),
    }
    p3 = tenure.work_duration(docs, AS_OF).filter("person_id = 'p3'").collect()[0]
    assert p3.company == "Initech"


def test_day_count_label(docs):
    got = tenure.day_count_tenure(docs, AS_OF).filter("person_id = 'p2'").collect()[0]
    assert got.duration == "1y 0m 5d"


def test_one_month_stints(ev):
    ends = {(r.company_name, r.date_from): r.date_to for r in publish.one_month_stints(ev).collect()}
    assert ends[("Acme Labs", "2020-01-31")] == "2020-02-29"
    assert ends[("Acme Corp", "2023-01-30")] == "2023-02-28"


def test_snapshot_ignores_arrival_order(ev):
    reversed_order = ev.withColumn("event_seq", F.when(F.col("event_seq") == 1, 2).when(F.col("event_seq") == 2, 1).otherwise(F.col("event_seq")))
    doc = snapshot.snapshot_from_events(reversed_order, AS_OF).filter("person_id = 'p1'").collect()[0]
    assert doc.last_update == "2023-01-20"


def test_searches_return_every_match_by_default(spark):
    from vitae.operators.search import search_profiles

    docs = spark.range(150).selectExpr(
        "concat('p', id) person_id", "'n' name", "'t' profile_text", "'s' current_status", "'2023-01-01' last_update", "'k' new_skill",
        "array(named_struct('company_name', 'Acme', 'date_from', '2020-01-01', 'date_to', '2021-01-01')) experiences",
        "array('a') skills_before_list", "array('a') skills_after_list",
    )
    assert search_profiles(docs, company="acme").count() == 150


def test_archived_and_logged_events_merge_into_one_snapshot(spark):
    event = (
        "person_id string, name string, new_skill string, last_update string, profile_text string, current_status string, "
        "skills_before array<string>, skills_after array<string>, "
        "companies array<struct<company_name string, date_from string, date_to string>>"
    )

    def record(person, day, skill, text="t"):
        return (person, "n", skill, day, text, "s", None, [skill], [("Acme", f"20{len(skill)}0-01-01", "2022-01-01")])

    archived = spark.createDataFrame(
        [("f1", 0, *record("a", "2023-05-01", "go")), ("f1", 1, *record("b", "2023-01-01", "go")), ("f2", 0, *record("c", None, "old"))],
        "file_name string, pos int, " + event,
    )
    logged = spark.createDataFrame(
        [(0, 1, *record("a", "2023-04-01", "sql")), (0, 2, *record("b", "2023-01-01", "sql")), (0, 2, *record("b", "2023-01-01", "sql")), (1, 2, *record("c", None, "new", "u"))],
        "topic_partition long, msg_offset long, " + event,
    )
    docs = {r.person_id: r for r in snapshot.snapshot_from_events(snapshot.ordered_events(archived, logged), "2024-01-01").collect()}
    assert docs["a"].last_update == "2023-05-01" and docs["a"].new_skill == "go"
    assert len(docs["b"].experiences) == 2 and docs["b"].skills_after_list == ["go"]
    assert docs["c"].new_skill == "new"


def test_yearly_lookup_reads_whole_numbers(spark):
    bodies = ['{"year": 2021}', '{"year": "2021"}', '{"year": 2021.5}', '{"year": true}', "{}", '{"year": " 2021"}']
    stored = spark.createDataFrame([(str(k), "people_yearly_stats", b) for k, b in enumerate(bodies)], "doc_id string, index_name string, body string")
    years = [r.year for r in reports.yearly_lookup(stored, numbers=True).collect()]
    assert years == ["2021", "2021", None, None, None, " 2021"]
    assert [r.doc_id for r in reports.yearly_lookup(stored, "2021", numbers=True).collect()] == ["0", "1"]
