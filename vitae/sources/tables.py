"""Reading the stored tables of a data folder.

Each table is one Parquet dataset named ``<folder>/<name>.parquet``. Readers
select only the columns they need, so Parquet column pruning reaches the scan.
"""

from pyspark.sql import DataFrame, SparkSession

PROFILE_MESSAGES = "profile_messages"
PROFILE_EVENTS = "profile_events"
PROFILE_DUMPS = "profile_dumps"
SNAPSHOT_DOCS = "snapshot_docs"
STORED_REPORTS = "stored_reports"
EVENT_LOG = "event_log"
PROFILE_ARCHIVE = "profile_archive"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def events(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return read_table(spark, data_dir, PROFILE_EVENTS, columns)


def messages(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return read_table(spark, data_dir, PROFILE_MESSAGES, columns)


def dumps(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return read_table(spark, data_dir, PROFILE_DUMPS, columns)


def snapshot_docs(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return read_table(spark, data_dir, SNAPSHOT_DOCS, columns)


def stored_reports(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return read_table(spark, data_dir, STORED_REPORTS, columns)


def event_log(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return read_table(spark, data_dir, EVENT_LOG, columns)


def archive(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return read_table(spark, data_dir, PROFILE_ARCHIVE, columns)
