"""Keeping the report current.

Two refresh modes:

* Recompute, the default.  Arrival decides what is new: every hour that newly arrived rows
  touch is recomputed from all current raw rows of that hour and replaced in the report.
  Late events count, replays change nothing, and any batching of arrivals gives the same
  report.  `refresh_from_table` learns the touched hours from the log that a `RawTable`
  keeps of its batches; `refresh_report` works on any raw rows and finds those above a
  saved _ingest_seq.  The mark moves only after the report write succeeded.
* `refresh_report_replace` (the literal rule).  Raw rows with ts after the report's
  latest load time are aggregated alone and upserted, overwriting matched measures.
  Events stored after a run whose load time passed their event time are never counted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel import schemas as S
from adfunnel.functions.keys import null_safe_equal
from adfunnel.functions.time import event_hour, timestamp_literal, utc_date
from adfunnel.operators.cursor import high_water_mark, newer_rows, touched_hours
from adfunnel.operators.enrich import enrich_with_company
from adfunnel.operators.joins import small_side_join
from adfunnel.plans.report import hourly_report
from adfunnel.session import scratch_path
from adfunnel.sources.raw_store import RawTable
from adfunnel.sources.report_store import ReportTable, SeqState

# Status lines of refresh runs.
IMPORTED = "Imported successfully."
NO_NEW_ROWS = "No new raw rows."
NO_NEW_DATA = "No new data found after {cursor}."


@dataclass
class RefreshResult:
    rows_written: int
    status: str
    saved_seq: int | None = None


def rows_of_hours(raw: DataFrame, hours) -> DataFrame:
    """Raw rows whose UTC (date, hour) of ts is among `hours`, a list of (date, hour) pairs.

    A ts range over the touched hours reaches the Parquet scan; the exact hour match is
    a broadcast semi join, the hours being bounded by the calendar (24 a day).
    """
    hours = sorted({(d, int(h)) for d, h in hours})
    lo = timestamp_literal(f"{hours[0][0].isoformat()} {hours[0][1]:02d}:00:00")
    hi = timestamp_literal(f"{hours[-1][0].isoformat()} {hours[-1][1]:02d}:00:00") + F.expr("INTERVAL 1 HOUR")
    ranged = raw.where((F.col("ts") >= lo) & (F.col("ts") < hi))
    bucketed = ranged.withColumns({"_dates": utc_date(F.col("ts")), "_hours": event_hour(F.col("ts"))})
    keys = F.broadcast(raw.sparkSession.createDataFrame(hours, "_dates date, _hours int"))
    return bucketed.join(keys, ["_dates", "_hours"], "left_semi").drop("_dates", "_hours")


def stale_report_rows(report: DataFrame, raw: DataFrame, jobs: DataFrame, saved_seq=None, loaded_at=None,
                      sources: str = S.DEFAULT_SOURCE) -> DataFrame:
    """Report rows of touched hours whose key the recomputation no longer produces (repeats each appear)."""
    hours = [tuple(r) for r in touched_hours(raw, saved_seq).select("dates", "hours").collect()]
    if not hours:
        return report.limit(0)
    touched = raw.sparkSession.createDataFrame(hours, "dates date, hours int")
    fresh = hourly_report(rows_of_hours(raw, hours), jobs, loaded_at or "1970-01-01 00:00:00", sources)
    in_touched = report.join(F.broadcast(touched), ["dates", "hours"], "left_semi")
    stale = in_touched.join(fresh, null_safe_equal(in_touched, fresh, S.REPORT_KEY), "left_anti")
    return stale.select(*S.STORED_REPORT_COLUMNS)


def _replace_hours(raw: DataFrame, hours: list[tuple], jobs: DataFrame, report: ReportTable, loaded_at, sources: str) -> int:
    """Recompute the report of some (date, hour) pairs from `raw`, which holds all their rows; returns the rows written."""
    touched = raw.sparkSession.createDataFrame(hours, "dates date, hours int")
    return report.replace_hours(touched, hourly_report(rows_of_hours(raw, hours), jobs, loaded_at, sources)).rows_written


def refresh_report(spark: SparkSession, raw: DataFrame, jobs: DataFrame, report: ReportTable, loaded_at,
                   saved_seq: int | None = None, state: SeqState | None = None,
                   sources: str = S.DEFAULT_SOURCE) -> RefreshResult:
    """Recompute every report hour touched by raw rows that arrived after the saved mark.

    `saved_seq` overrides the mark kept in `state`; with neither, every row is new.
    """
    mark = saved_seq if saved_seq is not None else (state.read() if state is not None else None)
    newer = raw if mark is None else raw.where(F.col(S.SEQ) > F.lit(int(mark)))
    # One pass finds the touched hours and the largest sequence number read.
    per_hour = newer.groupBy(utc_date(F.col("ts")).alias("dates"), event_hour(F.col("ts")).alias("hours")).agg(
        F.max(S.SEQ).alias("high")).collect()
    if not per_hour:
        return RefreshResult(0, NO_NEW_ROWS, mark)
    written = _replace_hours(raw, [(r.dates, r.hours) for r in per_hour], jobs, report, loaded_at, sources)
    high = max(r.high for r in per_hour)
    if state is not None:
        state.save(high)
    return RefreshResult(written, IMPORTED, high)


def refresh_from_table(raw: RawTable, jobs: DataFrame, report: ReportTable, loaded_at, state: SeqState | None = None,
                       sources: str = S.DEFAULT_SOURCE) -> RefreshResult:
    """Recompute every report hour that batches of `raw` touched since the last run, and read no other partition.

    `state` keeps the number of the last batch that the report holds; without it, all hours are recomputed.
    """
    hours, last = raw.touched_since(state.read() if state is not None else None)
    if not hours:
        return RefreshResult(0, NO_NEW_ROWS, last)
    written = _replace_hours(raw.read_hours(hours), hours, jobs, report, loaded_at, sources)
    if state is not None:
        state.save(last)
    return RefreshResult(written, IMPORTED, last)


def refresh_report_replace(spark: SparkSession, raw: DataFrame, jobs: DataFrame, report: ReportTable, loaded_at,
                           sources: str = S.DEFAULT_SOURCE, prune_dates: bool = False) -> RefreshResult:
    """The literal refresh: aggregate current raw rows newer than the report's cursor and upsert them.

    `prune_dates` adds the event_date bound of `slice_after` for raw tables whose stored
    dates are never before the date of ts.
    """
    # Formatted by Spark in the session zone: a collected timestamp would take the Python process's zone.
    cursor_text = high_water_mark(report.read()).select(F.date_format("cursor", "yyyy-MM-dd HH:mm:ss")).first()[0]
    sliced = newer_rows(raw, cursor_text, prune_dates=prune_dates)
    if sliced.isEmpty():
        return RefreshResult(0, NO_NEW_DATA.format(cursor=cursor_text))
    result = report.upsert(hourly_report(sliced, jobs, loaded_at, sources))
    return RefreshResult(result.rows_written, IMPORTED)


def changed_jobs(report: DataFrame, jobs: DataFrame) -> DataFrame:
    """Jobs of the report whose companies there differ from those the dimension gives them now."""
    stored = report.select("job_id", "company_id").distinct()
    now = enrich_with_company(stored.select("job_id").distinct(), jobs)
    sides = stored.withColumn("side", F.lit(1)).unionByName(now.withColumn("side", F.lit(2)))
    return sides.groupBy("job_id", "company_id").agg(F.sum("side").alias("sides")).where("sides <> 3").select("job_id").distinct()


def refresh_changed_jobs(spark: SparkSession, raw: DataFrame, jobs: DataFrame, report: ReportTable, loaded_at,
                         sources: str = S.DEFAULT_SOURCE) -> RefreshResult:
    """After jobs changed companies in the dimension, recompute these jobs' report rows and no others."""
    path = scratch_path(spark, "changed-jobs")
    changed_jobs(report.read(), jobs).write.parquet(path)
    changed = spark.read.schema("job_id string").parquet(path)
    fresh = hourly_report(small_side_join(raw, changed, "job_id", "left_semi"), jobs, loaded_at, sources)
    return RefreshResult(report.replace_jobs(changed, fresh).rows_written, IMPORTED)


def preview_replace(raw: DataFrame, jobs: DataFrame, report: DataFrame, loaded_at, rows: int = 20) -> DataFrame:
    """Up to `rows` whole rows that a literal refresh would write now."""
    sliced = newer_rows(raw, high_water_mark(report).scalar())
    return hourly_report(sliced, jobs, loaded_at).limit(rows)


def rebuild_report(raw: DataFrame, jobs: DataFrame, report: ReportTable, loaded_at, sources: str = S.DEFAULT_SOURCE) -> int:
    """Full rebuild from all raw events: every old row is gone, ids are new. Returns the row count."""
    return report.rebuild(hourly_report(raw, jobs, loaded_at, sources))


def seq_ranges(raw: DataFrame, k: int) -> list[tuple[int, int]]:
    """k ranges of _ingest_seq of equal width between the table's smallest and largest value, as (lo, hi]."""
    lo, hi = raw.agg(F.min(S.SEQ), F.max(S.SEQ)).first()
    if lo is None:
        return []
    lo, hi = int(lo), int(hi)
    cuts = [lo - 1] + [lo - 1 + ((hi - lo + 1) * i) // k for i in range(1, k)] + [hi]
    return [(cuts[i], cuts[i + 1]) for i in range(k)]
