"""Company labels and the report's shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel import schemas as S
from adfunnel.functions.time import timestamp_literal
from adfunnel.operators.joins import BROADCAST_ROW_LIMIT, small_side_join


def job_companies(jobs: DataFrame) -> DataFrame:
    """Distinct (job_id, company_id) pairs of the dimension; a NULL company is a pair too."""
    return jobs.where(F.col("job_id").isNotNull()).select("job_id", "company_id").distinct()


def enrich_with_company(funnel: DataFrame, jobs: DataFrame, row_limit: int | None = BROADCAST_ROW_LIMIT) -> DataFrame:
    """One row per funnel row and owning company; an unknown job gets one row with NULL company.

    job_id matches as exact text.  The dimension's group and campaign are ignored.  A job
    with k companies repeats its measures k times, so sums across companies double-count.
    """
    return small_side_join(funnel, job_companies(jobs), "job_id", "left", row_limit)


def shape_report(enriched: DataFrame, loaded_at, sources: str = S.DEFAULT_SOURCE) -> DataFrame:
    """Report names and order, with the source tag and one load time on every row."""
    renamed = enriched.withColumnsRenamed(S.MEASURE_RENAMES)
    stamped = renamed.withColumns({"updated_at": timestamp_literal(loaded_at), "sources": F.lit(sources)})
    return stamped.select(*S.REPORT_COLUMNS)


def zero_fill(report: DataFrame) -> DataFrame:
    """Absent measures written as 0 (counts) and 0.0 (bid_set, spend_hour) instead of NULL."""
    zeros = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in ("bid_set", "spend_hour")}
    zeros.update({c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in S.REPORT_MEASURES[2:]})
    return report.withColumns(zeros)
