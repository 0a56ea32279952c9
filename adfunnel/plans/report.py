"""The hourly report: raw events and the job dimension to report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adfunnel import schemas as S
from adfunnel.operators.enrich import enrich_with_company, shape_report, zero_fill
from adfunnel.operators.funnel import funnel_rows, hourly_funnel
from adfunnel.operators.joins import BROADCAST_ROW_LIMIT


def hourly_report(raw: DataFrame, jobs: DataFrame, loaded_at, sources: str = S.DEFAULT_SOURCE,
                  row_limit: int | None = BROADCAST_ROW_LIMIT, key: list[str] | None = None) -> DataFrame:
    """For each job and hour: clicks, spend, mean bid, conversions and applications, per owning company.

    One lazy plan: keyed state of the raw table (one shuffle on the raw key), one
    aggregate on the grain (one shuffle, combined map-side), a checked broadcast join to
    the dimension's (job, company) pairs and a projection.  `key` overrides the raw key.
    """
    funnel = hourly_funnel(funnel_rows(raw, key=key))
    return shape_report(enrich_with_company(funnel, jobs, row_limit), loaded_at, sources)


def hourly_report_zero_filled(raw: DataFrame, jobs: DataFrame, loaded_at, sources: str = S.DEFAULT_SOURCE) -> DataFrame:
    """The hourly report with absent measures written as 0 instead of NULL."""
    return zero_fill(hourly_report(raw, jobs, loaded_at, sources))
