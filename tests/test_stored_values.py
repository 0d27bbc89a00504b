"""Values read back from stored documents, on made-up rows."""

from vitae.operators.search import company_match
from vitae.operators.snapshot import newest_documents
from vitae.plans.reports import report_reload
from vitae.schemas import MONTHLY_INDEX, SNAPSHOT


def reloaded(spark, body):
    return report_reload(spark.createDataFrame([("2024-01", MONTHLY_INDEX, body)], "doc_id string, index_name string, body string")).first()


def test_report_values_of_another_type_are_null(spark):
    row = reloaded(
        spark,
        '{"month": 202401, "skills_people_count": [{"skill": 5, "count": 2}, {"skill": "go", "count": "3"}, 7],'
        ' "companies_people_count": {"company": "a"}, "similarity_by_skills": [{"person": "p", "most_similar_person": null}],'
        ' "best_person_in_month_by_skills": "p"}',
    )
    assert row.month is None and row.companies_people_count is None and row.similarity_by_company is None
    assert [e and tuple(e) for e in row.skills_people_count] == [(None, 2), ("go", None), None]
    assert [tuple(e) for e in row.similarity_by_skills] == [("p", None)]
    assert row.best_person_in_month_by_skills == "p"


def test_only_decimal_digits_belong_to_words(spark):
    jobs = [("a½b", None, None), ("x٣y", None, None)]
    docs = spark.createDataFrame([("p", jobs)], "person_id string, experiences array<struct<company_name string, date_from string, date_to string>>")
    assert [company_match(docs, word).count() for word in ("b", "½", "y", "x٣y")] == [1, 0, 0, 1]


def test_newest_document_of_a_person(spark):
    rows = [{"person_id": "p", "last_update": day, "name": name} for day, name in (("2024-01-02", "new"), (None, "undated"), ("2023-12-31", "old"))]
    docs = spark.createDataFrame([tuple(r.get(f.name) for f in SNAPSHOT.fields) for r in rows + [{"person_id": "q"}]], SNAPSHOT)
    assert {r.person_id: r.name for r in newest_documents(docs).collect()} == {"p": "new", "q": None}
