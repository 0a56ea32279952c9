"""How current the report is, and what late events cost, judged by when raw rows were stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfunnel import schemas as S
from adfunnel.functions.time import event_hour, utc_date


def _stored(raw: DataFrame, arrivals: DataFrame) -> DataFrame:
    """(ts, stored_at) of every stored row whose arrival was logged."""
    return raw.select("ts", S.SEQ).join(arrivals.select(S.SEQ, "stored_at"), S.SEQ).select("ts", "stored_at")


def report_freshness(raw: DataFrame, arrivals: DataFrame, report: DataFrame) -> DataFrame:
    """Per hour: the latest storage time of its raw rows, the report's latest load time, and whether it is stale."""
    none = F.lit(None).cast("timestamp")
    stored = _stored(raw, arrivals).select(utc_date(F.col("ts")).alias("dates"), event_hour(F.col("ts")).alias("hours"), "stored_at", none.alias("updated_at"))
    loaded = report.select("dates", "hours", none.alias("stored_at"), "updated_at")
    hours = stored.unionByName(loaded).groupBy("dates", "hours").agg(F.max("stored_at").alias("last_stored_at"), F.max("updated_at").alias("loaded_at"))
    behind = F.unix_micros("last_stored_at") - F.unix_micros("loaded_at")
    return hours.withColumns({"behind_s": behind / F.lit(1e6), "stale": F.col("loaded_at").isNull() | F.coalesce(behind > 0, F.lit(False))})


def refresh_cost_profile(raw: DataFrame, arrivals: DataFrame, period_s: int = 300) -> DataFrame:
    """Per refresh run, one every `period_s` seconds: its new rows and hours, and what late rows alone made it read.

    A row is late when it was stored more than one period after its ts.  forced_hours are those whose
    new rows are all late; forced_rows_read counts every row of these hours stored until the run.
    """
    period = period_s * 1_000_000
    micros = F.unix_micros("stored_at")
    run = F.timestamp_micros(micros + F.pmod(-micros, F.lit(period)))
    late = micros - F.unix_micros("ts") > period
    per_hour = _stored(raw, arrivals).groupBy(run.alias("run_at"), F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("new_rows"), F.every(late).alias("forced"))
    until_run = Window.partitionBy("hour").orderBy("run_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_hour.withColumn("stored_rows", F.sum("new_rows").over(until_run)).groupBy("run_at").agg(
        F.sum("new_rows").alias("new_rows"),
        F.count(F.lit(1)).alias("touched_hours"),
        F.count_if("forced").alias("forced_hours"),
        F.sum(F.when(F.col("forced"), F.col("stored_rows")).otherwise(0)).alias("forced_rows_read"),
    )
