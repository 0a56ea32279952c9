"""Events the literal refresh rule never counts.

A literal run at load time L reads raw rows with ts after the previous run's load time.
An event stored after a run whose load time L is already at or past its ts is skipped by
every later run: it is lost when some run L satisfies ts <= L < stored_at.

When a row was stored is known from the ingest's log, by its _ingest_seq; rows that the log
misses are left out.  Runs are the distinct load times of the report, cut to seconds.
The number of runs before a time x is read from a per-hour index spanning the runs
(24 rows a day): runs before the hour plus runs earlier in the hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfunnel import schemas as S
from adfunnel.operators.joins import small_side_join
from adfunnel.operators.keyed import latest_per_key


def run_index(report: DataFrame) -> DataFrame:
    """Per hour spanned by the report's runs: runs before the hour and the sorted runs inside it."""
    runs = report.select(F.date_trunc("second", "updated_at").alias("run")).where(F.col("run").isNotNull()).distinct()
    in_hour = runs.groupBy(F.date_trunc("hour", "run").alias("_h")).agg(
        F.array_sort(F.collect_list("run")).alias("_in_hour"), F.count(F.lit(1)).alias("_n"))
    span = runs.agg(F.min("run").alias("lo"), F.max("run").alias("hi"))
    hours = span.select(F.explode(F.sequence(F.date_trunc("hour", "lo"), F.date_trunc("hour", "hi"),
                                             F.expr("INTERVAL 1 HOUR"))).alias("_h"))
    dense = hours.join(in_hour, "_h", "left")
    earlier = Window.orderBy("_h").rowsBetween(Window.unboundedPreceding, -1)
    return dense.select(
        "_h",
        F.coalesce(F.sum(F.coalesce("_n", F.lit(0))).over(earlier), F.lit(0)).alias("_before"),
        F.coalesce("_in_hour", F.array().cast("array<timestamp>")).alias("_in_hour"),
    )


def _runs_before(rows: DataFrame, column: str, index: DataFrame, name: str) -> DataFrame:
    """Adds `name`: the number of runs strictly before the time in `column`."""
    first_hour = index.agg(F.min("_h")).scalar()
    total = index.agg(F.sum(F.size("_in_hour"))).scalar()
    keyed = rows.withColumn("_h", F.date_trunc("hour", F.col(column)))
    joined = small_side_join(keyed, index, "_h", "left")
    inside = F.size(F.filter(F.col("_in_hour"), lambda r: r < F.col(column)))
    count = (F.when(F.col(column).isNull(), F.lit(None))
             .when(F.col("_before").isNotNull(), F.col("_before") + inside)
             .when(F.col("_h") < first_hour, F.lit(0))
             .otherwise(total))
    return joined.withColumn(name, count.cast("bigint")).drop("_h", "_before", "_in_hour")


def replace_mode_loss(raw: DataFrame, report: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Counted current events the literal rule skips, with their storage time and the runs that passed them.

    `arrivals` has _ingest_seq and stored_at.  runs_passed = runs with ts <= run < stored_at.  Before the
    first run's hour no run precedes a time; after the last run's hour every run does.
    """
    current = latest_per_key(raw, carry=["custom_track"]).where(F.col("custom_track").isin(*S.COUNTED_TRACKS))
    stored = current.join(arrivals.select(S.SEQ, "stored_at"), S.SEQ)
    index = run_index(report)
    at_ts = _runs_before(stored, "ts", index, "_runs_before_ts")
    at_store = _runs_before(at_ts, "stored_at", index, "_runs_before_store")
    passed = (F.col("_runs_before_store") - F.col("_runs_before_ts")).alias("runs_passed")
    lost = at_store.select(*S.RAW_KEY, "custom_track", S.SEQ, "stored_at", passed)
    return lost.where(F.col("runs_passed") > 0)
