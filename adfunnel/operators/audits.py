"""Audits that keep dropped, replaced and repeated data visible.

Each audit is one or two aggregates over a table; none brings a group to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel import schemas as S
from adfunnel.functions.bids import is_numeric_bid
from adfunnel.functions.time import utc_date
from adfunnel.operators.enrich import job_companies
from adfunnel.operators.funnel import funnel_rows
from adfunnel.operators.joins import BROADCAST_ROW_LIMIT, small_side_join
from adfunnel.operators.keyed import latest_per_key

REPORT_MEASURE_COLUMNS = S.REPORT_MEASURES


def event_date_mismatch(raw: DataFrame) -> DataFrame:
    """Per stored event_date: rows, and rows whose event_date is not the UTC date of ts."""
    return raw.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("event_date").eqNullSafe(utc_date(F.col("ts")))).alias("mismatched"),
    )


def raw_key_collisions(raw: DataFrame) -> DataFrame:
    """Raw keys that received two or more different events (copies ignored), with their sequence range.

    Two aggregates: versions per key first (copies collapse map-side), then keys.
    """
    content = [c for c in S.RAW_COLUMNS if c != S.SEQ]
    versions = raw.groupBy(*content).agg(
        F.count(F.lit(1)).alias("_rows"), F.min(S.SEQ).alias("_first"), F.max(S.SEQ).alias("_last")
    )
    keys = versions.groupBy(*S.RAW_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("_rows").cast("bigint").alias("rows"),
        F.min("_first").alias("first_seq"),
        F.max("_last").alias("last_seq"),
    )
    return keys.where(F.col("versions") >= 2)


def uncounted_tracks(raw: DataFrame) -> DataFrame:
    """Current rows per event-type value the report never counts (exact text; NULL is its own row)."""
    current = latest_per_key(raw, carry=["custom_track"])
    counted = F.coalesce(F.col("custom_track").isin(*S.COUNTED_TRACKS), F.lit(False))
    return current.where(~counted).groupBy("custom_track").agg(F.count(F.lit(1)).alias("rows"))


def unparsed_bids(raw: DataFrame) -> DataFrame:
    """Current click rows per bid text that is present but not a number."""
    current = latest_per_key(raw, carry=["custom_track", "bid"])
    clicks = current.where((F.col("custom_track") == S.CLICK) & F.col("bid").isNotNull() & ~is_numeric_bid(F.col("bid")))
    return clicks.groupBy("bid").agg(F.count(F.lit(1)).alias("clicks"))


def unmatched_jobs(raw: DataFrame, jobs: DataFrame, row_limit: int | None = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Jobs with counted events and no dimension row (exact text), with their event count and time range."""
    per_job = funnel_rows(raw).groupBy("job_id").agg(
        F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    known = job_companies(jobs).select("job_id").distinct()
    return small_side_join(per_job, known, "job_id", "left_anti", row_limit)


def multi_company_jobs(jobs: DataFrame) -> DataFrame:
    """Jobs owned by two or more distinct companies: the sorted company codes and the job's dimension rows."""
    per_job = jobs.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(
        F.count_distinct("company_id").alias("companies"),
        F.array_sort(F.collect_set("company_id")).alias("company_ids"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per_job.where(F.col("companies") >= 2)


def compact_report(report: DataFrame) -> DataFrame:
    """One row per null-safe report key: the latest updated_at, then the larger id."""
    others = [c for c in S.STORED_REPORT_COLUMNS if c not in S.REPORT_KEY and c not in ("updated_at", "id")]
    winner = F.max(F.struct("updated_at", "id", *others)).alias("_w")
    kept = report.groupBy(*S.REPORT_KEY).agg(winner)
    return kept.select([F.col(c) if c in S.REPORT_KEY else F.col(f"_w.{c}").alias(c) for c in S.STORED_REPORT_COLUMNS])


def report_key_duplicates(report: DataFrame) -> DataFrame:
    """Report keys stored more than once, with the number of copies and their load-time range."""
    keys = report.groupBy(*S.REPORT_KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.min("updated_at").alias("first_loaded"), F.max("updated_at").alias("last_loaded")
    )
    return keys.where(F.col("copies") >= 2)


def company_daily_totals(report: DataFrame) -> DataFrame:
    """Per company and day over the compacted report: distinct jobs and summed measures (jobs count per owner)."""
    return compact_report(report).groupBy("company_id", "dates").agg(
        F.count_distinct("job_id").alias("jobs"),
        *[F.sum(c).cast("bigint").alias(c) for c in S.REPORT_MEASURES[2:]],
        F.sum("spend_hour").cast("double").alias("spend_hour"),
    )


def differs(a, b, is_double: bool):
    both = a.isNotNull() & b.isNotNull()
    if is_double:
        gap = F.abs(a - b) > F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b))
        same = (a.isNull() & b.isNull()) | (both & ~gap)
    else:
        same = a.eqNullSafe(b)
    return ~same


def report_drift(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Keys missing from the stored report, extra in it, or stored with different measures.

    `stored` is compacted to one row per key first.  Keys compare null-safe; doubles
    differ when their relative gap exceeds 1e-9; NULL differs from every value.
    """
    key = S.REPORT_GRAIN + ["company_id"]
    left = compact_report(stored).select(*key, *[F.col(c).alias(f"s_{c}") for c in S.REPORT_MEASURES], F.lit(True).alias("_s"))
    right = fresh.select(*key, *[F.col(c).alias(f"f_{c}") for c in S.REPORT_MEASURES], F.lit(True).alias("_f"))
    cond = None
    for c in key:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    joined = left.join(right, cond, "full_outer")
    changed = None
    for c in S.REPORT_MEASURES:
        d = differs(joined[f"s_{c}"], joined[f"f_{c}"], c in ("bid_set", "spend_hour"))
        changed = d if changed is None else changed | d
    status = (
        F.when(joined["_s"].isNull(), F.lit("missing"))
        .when(joined["_f"].isNull(), F.lit("extra"))
        .when(changed, F.lit("different"))
    )
    keys = [F.coalesce(left[c], right[c]).alias(c) for c in key]
    return joined.select(*keys, status.alias("status")).where(F.col("status").isNotNull())
