"""The job dimension as a comma-separated file with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel import schemas as S


def load_jobs_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load the dimension: skip the header, bind columns by header name, every field a string.

    White space inside fields and case are kept; an empty field is NULL.  Column order
    in the file does not matter.
    """
    frame = (spark.read.option("header", "true").option("inferSchema", "false")
             .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
             .option("nullValue", "").option("emptyValue", None).csv(path))
    return frame.select([F.col(c).cast("string").alias(c) for c in S.JOB_COLUMNS])


def write_jobs_csv(jobs: DataFrame, path: str) -> None:
    """Write the dimension as CSV files with the header group_id,job_id,campaign_id,company_id; NULL as empty."""
    (jobs.select(*S.JOB_COLUMNS).write.mode("errorifexists").option("header", "true")
         .option("nullValue", "").option("emptyValue", "\"\"").option("ignoreLeadingWhiteSpace", "false")
         .option("ignoreTrailingWhiteSpace", "false").csv(path))
