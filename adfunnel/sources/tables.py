"""Batch readers for the four tables, conformed to their fixed schemas.

A table is a Parquet file or folder.  Readers select the known columns by name and cast
them to the declared types (stored timestamps without a zone become UTC instants), so
every operator sees the same schema whatever wrote the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel import schemas as S
from adfunnel.sources.files import path_exists


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to its types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(folder: str, name: str) -> str:
    """Location of table `name` inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_tracking(spark: SparkSession, path: str | None = None, fmt: str = "parquet", **options: str) -> DataFrame:
    """Batch scan of the raw event table, every stored row, with its 30 columns.

    Parquet by default; any other source by format name with its options (for example
    a Cassandra connector with `keyspace` and `table`).  Filters on event_date and ts
    that the caller adds reach the scan (partition pruning on event_date for
    partitioned tables, row-group skipping on ts).
    """
    reader = spark.read.format(fmt).options(**options)
    return conform(reader.load(path) if path else reader.load(), S.RAW_SCHEMA)


def read_jobs(spark: SparkSession, path: str) -> DataFrame:
    """The job dimension: group_id, job_id, campaign_id, company_id, all strings."""
    return conform(spark.read.parquet(path), S.JOB_SCHEMA)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The stored report with its 16 columns."""
    return conform(spark.read.parquet(path), S.REPORT_SCHEMA)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of stored stream records: partition, offset, timestamp, value."""
    return conform(spark.read.parquet(path), S.MESSAGE_SCHEMA)


class TableFolder:
    """A folder holding the tables by name: tracking_messages, tracking_events, job_table, funnel_report."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def tracking_events(self) -> DataFrame:
        return read_tracking(self.spark, self.path("tracking_events"))

    def tracking_messages(self) -> DataFrame:
        return read_messages(self.spark, self.path("tracking_messages"))

    def job_table(self) -> DataFrame:
        return read_jobs(self.spark, self.path("job_table"))

    def tracking_arrivals(self) -> DataFrame:
        return conform(self.spark.read.parquet(self.path("tracking_arrivals")), S.ARRIVAL_SCHEMA)

    def funnel_report(self) -> DataFrame:
        return read_report(self.spark, self.path("funnel_report"))


def ensure_tables(spark: SparkSession, raw_path: str, report_path: str, jobs_path: str | None = None,
                  prefix: str = "") -> None:
    """Declare the raw, report and (optionally) dimension tables in the session catalog over their folders.

    The raw table is partitioned by event_date and the report by dates; a new table
    reads as empty with its schema.  Call it again after a write that adds partitions: it registers them.
    """
    def declare(name, schema, path, partition):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        part = f" PARTITIONED BY ({partition})" if partition else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {prefix}{name} ({columns}) USING parquet{part} LOCATION '{path}'")
        if partition and path_exists(spark, path):
            spark.sql(f"ALTER TABLE {prefix}{name} RECOVER PARTITIONS")

    declare("tracking_events", S.RAW_SCHEMA, raw_path, "event_date")
    declare("funnel_report", S.REPORT_SCHEMA, report_path, "dates")
    if jobs_path:
        declare("job_table", S.JOB_SCHEMA, jobs_path, None)
