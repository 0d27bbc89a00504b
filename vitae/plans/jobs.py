"""Runnable jobs: each reads the tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``, reads whole tables (only the columns
it needs) and returns its result without collecting it. Jobs that write
tables (new snapshot versions, report tables, quarantines, stream outputs)
write under the session's shared folder (see :mod:`vitae.session`) and
return what they wrote, read back.

Parameters of searches and slices use fixed example values here; the
operators they call take any value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitae.functions.dates import iso_day

from vitae.operators import counts, events as ev, publish, quality, ranking, search, similarity, snapshot, tenure, trends
from vitae.operators.sketch import count_min_estimates
from vitae.plans import reports, store
from vitae.schemas import MONTHLY_INDEX, SNAPSHOT_COLUMNS, YEARLY_INDEX, YEARLY_REPORT
from vitae.session import fresh_path, materialize
from vitae.sinks.tables import read_keyed_partitions, write_keyed_partitions, write_version
from vitae.sources import dumps as dump_source
from vitae.sources import messages as msg
from vitae.sources import tables
from vitae.streaming import jobs as streams
from vitae.streaming.source import table_records

# Example parameters of the parameterised jobs.
EXAMPLE_MONTH = "2023-01"
EXAMPLE_COMPANY = "systems"
EXAMPLE_SKILL = "go ops"
EXAMPLE_DATE_FROM = "2015-01-01"
EXAMPLE_DATE_TO = "2018-12-31"
AS_OF = None  # today

EVENT_COLUMNS = ("event_seq", "person_id", "last_update", "skills_after", "companies")


def _events(spark, data_dir, columns=None):
    return tables.events(spark, data_dir, columns)


# ---- counts and rankings -------------------------------------------------


def skill_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact occurrences of each skill over all events."""
    return counts.skill_counts(_events(spark, data_dir, ["skills_after"]))


def company_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact job entries per employer name over all events."""
    return counts.company_counts(_events(spark, data_dir, ["companies"]))


def cms_skill_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-min estimates of skill occurrences (eps 0.001, delta 0.01)."""
    occ = counts.skill_occurrences(_events(spark, data_dir, ["skills_after"]))
    return count_min_estimates(occ, "skill").select("skill", "estimated_count")


def cms_company_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-min estimates of employer job entries (eps 0.001, delta 0.01)."""
    occ = counts.company_occurrences(_events(spark, data_dir, ["companies"]))
    return count_min_estimates(occ, "company").select("company", "estimated_count")


def month_slice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of one example month."""
    return ev.month_slice(_events(spark, data_dir), EXAMPLE_MONTH)


def distinct_months_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.distinct_months(_events(spark, data_dir))


def events_per_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.events_per_month(_events(spark, data_dir))


def top_skills_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent skills of each month."""
    dated = ev.dated(_events(spark, data_dir, ["last_update", "skills_after"]))
    return counts.top_skills(dated, ["month"], 20).select("month", "rank", "skill", "count")


def top_companies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 most frequent employers of each month."""
    dated = ev.dated(_events(spark, data_dir, ["last_update", "companies"]))
    return counts.top_companies(dated, ["month"], 10).select("month", "rank", "company", "count")


def latest_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.latest_state(_events(spark, data_dir))


def skills_per_person_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.skills_per_person(_events(spark, data_dir))


def companies_per_person_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.companies_per_person(_events(spark, data_dir))


def _monthly_latest(spark, data_dir):
    dated = ev.dated(_events(spark, data_dir, list(EVENT_COLUMNS)))
    return ev.latest_state(dated, ["month"])


def best_by_skills_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.best_by_skills(_monthly_latest(spark, data_dir), ["month"])


def best_by_companies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.best_by_companies(_monthly_latest(spark, data_dir), ["month"])


# ---- flattening and person versions --------------------------------------


def explode_companies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    flat = ev.explode_companies(_events(spark, data_dir))
    return flat.select(
        "event_seq", "job_pos", "person_id", "name", "profile_text", "current_status",
        "skills_before", "skills_after", "new_skill", "last_update", "company_name", "date_from", "date_to",
    )


def normalize_experiences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    flat = ev.explode_companies(_events(spark, data_dir, ["event_seq", "person_id", "companies"]))
    return snapshot.normalize_experiences(flat, AS_OF)


def dedup_stint_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    flat = ev.explode_companies(_events(spark, data_dir))
    return snapshot.dedup_stint_events(flat, AS_OF)


def merge_person_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot.merge_person_versions(_events(spark, data_dir), AS_OF)


def adapt_input_shape_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person versions built from the flat job-row shape of the events."""
    flat = ev.explode_companies(_events(spark, data_dir))
    return snapshot.merge_person_versions(flat, AS_OF)


def person_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot.snapshot_from_events(_events(spark, data_dir), AS_OF)


def longest_stint_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tenure.longest_stint(_events(spark, data_dir), AS_OF)


# ---- similarity -----------------------------------------------------------


def _month_sets(spark, data_dir):
    return similarity.item_sets(ev.dated(_events(spark, data_dir, list(EVENT_COLUMNS))), ["month"])


def item_sets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _month_sets(spark, data_dir).select("month", "kind", "person_id", "items")


def item_vocabulary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.item_vocabulary(_month_sets(spark, data_dir), ["month"]).select("month", "kind", "item", "idx")


def multi_hot_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    sets = materialize(_month_sets(spark, data_dir))
    vocab = similarity.item_vocabulary(sets, ["month"])
    return similarity.multi_hot_features(sets, vocab, ["month"])


def minhash_signatures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.minhash_signatures(_month_sets(spark, data_dir), ["month"])


def similar_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.similar_pairs(_month_sets(spark, data_dir), ["month"])


def nearest_neighbour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    nearest = similarity.minhash_nearest(_month_sets(spark, data_dir), ["month"])
    return nearest.select("month", "kind", "person", "most_similar_person")


def _kind_job(kind, fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(ev.dated(_events(spark, data_dir, list(EVENT_COLUMNS))), kind, ["month"])

    return job


def similar_by_skills_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kind_job("skills", similarity.similar_by)(spark, data_dir)


def similar_by_companies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kind_job("companies", similarity.similar_by)(spark, data_dir)


def exact_nearest_by_skills_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kind_job("skills", similarity.exact_nearest_by)(spark, data_dir)


def exact_nearest_by_companies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kind_job("companies", similarity.exact_nearest_by)(spark, data_dir)


def approx_nearest_by_skills_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kind_job("skills", similarity.approx_nearest_by)(spark, data_dir)


def approx_nearest_by_companies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kind_job("companies", similarity.approx_nearest_by)(spark, data_dir)


# ---- reports --------------------------------------------------------------


def monthly_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_report(_events(spark, data_dir, list(EVENT_COLUMNS)))


def yearly_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly statistics, written as one document per year to the yearly table."""
    yearly = reports.yearly_report(_events(spark, data_dir, list(EVENT_COLUMNS)))
    path = fresh_path(spark, YEARLY_INDEX)
    write_keyed_partitions(yearly, path, "year")
    schema = T.StructType([f for f in YEARLY_REPORT.fields if f.name != "year"] + [YEARLY_REPORT["year"]])
    return read_keyed_partitions(spark, path, schema).select(*YEARLY_REPORT.fieldNames())


def report_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_json(reports.monthly_report(_events(spark, data_dir, list(EVENT_COLUMNS))))


def report_reload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_reload(tables.stored_reports(spark, data_dir))


def report_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store new monthly reports over the stored ones, replacing only their months."""
    new_docs = reports.report_json(reports.monthly_report(_events(spark, data_dir, list(EVENT_COLUMNS))))
    stored, fresh = store.report_table_rows(tables.stored_reports(spark, data_dir), new_docs, MONTHLY_INDEX)
    path = fresh_path(spark, MONTHLY_INDEX)
    write_keyed_partitions(stored, path, "month")
    write_keyed_partitions(fresh, path, "month")
    schema = T.StructType(
        [T.StructField("origin", T.StringType()), T.StructField("body", T.StringType()), T.StructField("month", T.StringType())]
    )
    return read_keyed_partitions(spark, path, schema).select("month", "origin", "body")


def batch_monthly_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly reports from the export files; unreadable files go to a quarantine table."""
    events, quarantine = dump_source.scan_dumps(tables.dumps(spark, data_dir))
    quarantine.write.mode("errorifexists").parquet(fresh_path(spark, "dump_quarantine"))
    ordered = events.withColumn("event_seq", F.struct("file_name", "pos")).select(*EVENT_COLUMNS)
    # The report reads its events several times, so the files are parsed into a table first.
    return reports.monthly_report(materialize(ordered))


def monthly_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_lookup(tables.stored_reports(spark, data_dir))


def yearly_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yearly_lookup(tables.stored_reports(spark, data_dir))


def yearly_lookup_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored yearly documents, with years stored as text or as numbers."""
    return reports.yearly_lookup(tables.stored_reports(spark, data_dir), numbers=True)


def report_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top lists and best people of every month and year, written by period."""
    summary = reports.report_summary(_events(spark, data_dir, list(EVENT_COLUMNS)))
    return _versioned(spark, summary, "report_summary")


def neighbour_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone's most similar other person per month and year, written as one flat table."""
    edges = reports.neighbour_edges(_events(spark, data_dir, list(EVENT_COLUMNS)))
    return _versioned(spark, edges, "neighbour_edges")


def skill_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """People listing each skill per month, against the month before."""
    return trends.skill_trends(ev.dated(_events(spark, data_dir, list(EVENT_COLUMNS))))


# ---- search and tenure over stored documents -----------------------------


def _docs(spark, data_dir):
    return tables.snapshot_docs(spark, data_dir)


def company_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.company_match(_docs(spark, data_dir), EXAMPLE_COMPANY)


def period_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.period_overlap(_docs(spark, data_dir), EXAMPLE_DATE_FROM, EXAMPLE_DATE_TO, AS_OF)


def matching_experiences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.matching_experiences(_docs(spark, data_dir), EXAMPLE_COMPANY, EXAMPLE_DATE_FROM, None, AS_OF)


def skill_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.skill_filter(_docs(spark, data_dir), EXAMPLE_SKILL, strip=True).select("person_id")


def company_substring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.company_substring(_docs(spark, data_dir), "labs", None)


def search_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.search_profiles(_docs(spark, data_dir), EXAMPLE_COMPANY, EXAMPLE_SKILL, EXAMPLE_DATE_FROM, None, None, AS_OF)


def detailed_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.detailed_search(_docs(spark, data_dir), EXAMPLE_COMPANY, None, EXAMPLE_DATE_FROM, None, None, AS_OF)


def list_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.list_profiles(_docs(spark, data_dir), 100)


def distinct_stints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.distinct_stints(_docs(spark, data_dir))


def calendar_tenure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tenure.calendar_tenure(_docs(spark, data_dir), AS_OF)


def day_count_tenure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tenure.day_count_tenure(_docs(spark, data_dir), AS_OF)


def work_duration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tenure.work_duration(_docs(spark, data_dir), AS_OF)


def employer_moves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many people went from one employer to another."""
    return trends.employer_moves(_docs(spark, data_dir))


# ---- stored-table updates -------------------------------------------------


def _versioned(spark, df, name):
    path = write_version(df, fresh_path(spark, name))
    return spark.read.parquet(path)


def keyed_replace_job(spark: SparkSession, data_dir: str) -> DataFrame:
    new = snapshot.snapshot_from_events(_events(spark, data_dir), AS_OF)
    return _versioned(spark, store.keyed_replace(_docs(spark, data_dir), new), "people_snapshot")


def keyed_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = ev.latest_state(_events(spark, data_dir, ["event_seq", "person_id", "name", "current_status", "new_skill", "last_update"]))
    updates = latest.select(
        "person_id", "name", "current_status", "new_skill",
        F.date_format(iso_day("last_update"), "yyyy-MM-dd").alias("last_update"),
    )
    supplied = {"name", "current_status", "new_skill", "last_update"}
    merged = store.keyed_upsert(_docs(spark, data_dir), updates, supplied)
    return _versioned(spark, merged.select(*SNAPSHOT_COLUMNS), "people_snapshot")


def snapshot_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    new = snapshot.snapshot_from_events(_events(spark, data_dir), AS_OF)
    return _versioned(spark, store.snapshot_refresh(_docs(spark, data_dir), new), "people_snapshot")


def snapshot_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log with each person's newest day only, written as a new version.

    The stored documents are written anew too, one for each person: the newest.
    """
    write_version(snapshot.newest_documents(_docs(spark, data_dir)), fresh_path(spark, "people_snapshot"))
    return _versioned(spark, snapshot.newest_day_events(tables.event_log(spark, data_dir)), "event_log")


def snapshot_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current documents from archived files and logged events; unreadable files go to a quarantine table."""
    archived, quarantine = dump_source.scan_dumps(tables.archive(spark, data_dir))
    quarantine.write.mode("errorifexists").parquet(fresh_path(spark, "archive_quarantine"))
    events = snapshot.ordered_events(archived, tables.event_log(spark, data_dir))
    return _versioned(spark, snapshot.snapshot_from_events(events, AS_OF), "people_snapshot")


# ---- topic records and export files ---------------------------------------


def parse_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.parse_profiles(tables.messages(spark, data_dir))


def parse_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records, also written to a rejects table."""
    rejects = msg.parse_rejects(tables.messages(spark, data_dir))
    return _versioned(spark, rejects, "rejects")


def missing_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.missing_fields(tables.messages(spark, data_dir))


def duplicate_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.duplicate_messages(tables.messages(spark, data_dir))


def json_array_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events of the export files; unreadable files go to a quarantine table."""
    events, quarantine = dump_source.scan_dumps(tables.dumps(spark, data_dir))
    quarantine.write.mode("errorifexists").parquet(fresh_path(spark, "dump_quarantine"))
    return events


def keyed_json_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events as keyed JSON messages, written to a message folder."""
    out = publish.keyed_json_publish(_events(spark, data_dir))
    return _versioned(spark, out, "published")


def one_month_stints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish.one_month_stints(_events(spark, data_dir, ["event_seq", "companies"]))


def replay_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish.replay_order(_events(spark, data_dir, ["event_seq", "date", "person_id"]))


def replay_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export events replayed as keyed messages in producer order, written to a folder."""
    events, _ = dump_source.scan_dumps(tables.dumps(spark, data_dir))
    out = publish.replay_messages(events)
    return _versioned(spark, out.orderBy("replay_rank"), "replayed")


def first_events_by_person_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish.first_events_by_person(_events(spark, data_dir), 1000)


# ---- quality --------------------------------------------------------------


def null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(_events(spark, data_dir))


def feed_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.feed_summary(_events(spark, data_dir, ["person_id", "last_update"]))


def array_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.array_coverage(_events(spark, data_dir, ["skills_after", "companies"]))


def malformed_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.malformed_dates(_events(spark, data_dir, ["last_update", "date", "companies"]))


def snapshot_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.snapshot_checks(_docs(spark, data_dir))


# ---- streaming ------------------------------------------------------------


def _layout(spark, name):
    return streams.Layout(fresh_path(spark, name))


def stream_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record values read from the topic table as a stream, each record once."""
    layout = _layout(spark, "stream_source")
    streams.stream_values(table_records(spark, data_dir), layout).awaitTermination()
    return streams.current_values(spark, layout)


def stream_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = _layout(spark, "stream_snapshot")
    streams.start_snapshot(table_records(spark, data_dir), layout, AS_OF).awaitTermination()
    return streams.current_snapshot(spark, layout)


def stream_monthly_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = _layout(spark, "stream_monthly")
    streams.start_monthly(table_records(spark, data_dir), layout).awaitTermination()
    return streams.current_reports(spark, layout)


def stream_report_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary of every month and year kept from the stream, beside its edge table."""
    layout = _layout(spark, "stream_report_tables")
    streams.start_report_tables(table_records(spark, data_dir), layout).awaitTermination()
    return streams.current_report_tables(spark, layout)[0]


def stream_top_skills_job(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = _layout(spark, "stream_top_skills")
    streams.start_top_skills(table_records(spark, data_dir), layout).awaitTermination()
    return streams.current_top_skills(spark, layout)


def stream_app_job(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = _layout(spark, "stream_app")
    streams.run_app(table_records(spark, data_dir), layout, AS_OF)
    return streams.current_snapshot(spark, layout)
