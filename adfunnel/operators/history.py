"""The hourly funnel's past: every set of figures that a row has had, and when it held.

A stored event changes the funnel by what it adds, less what the event it replaces had added.
These changes are summed per funnel row and storage time, and then in order of time, so no
earlier state of the table is ever built.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfunnel import schemas as S
from adfunnel.functions.bids import exact_bid
from adfunnel.operators.audits import differs
from adfunnel.operators.funnel import GRAIN_IDS, bucket_by_hour, fill_defaults, filter_event_type

COUNTS = {"clicks": S.CLICK, "conversions": S.CONVERSION, "qualified": S.QUALIFIED, "unqualified": S.UNQUALIFIED}


def stored_changes(raw: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Events that began (weight 1) or ceased (weight -1) to be the current row of their raw key, and when.

    Rows stored together count as one step.  A row stored later with a smaller _ingest_seq never becomes current.
    Rows whose storage time is not known are left out.
    """
    carried = ["custom_track", "bid", *GRAIN_IDS]
    stored = raw.select(*S.RAW_KEY, S.SEQ, *carried).join(arrivals.select(S.SEQ, "stored_at"), S.SEQ)
    steps = stored.groupBy(*S.RAW_KEY, "stored_at").agg(F.max(F.struct(S.SEQ, *carried)).alias("new"))
    before = Window.partitionBy(*S.RAW_KEY).orderBy("stored_at").rowsBetween(Window.unboundedPreceding, -1)
    replaced = steps.withColumn("old", F.max("new").over(before)).where(F.col("old").isNull() | (F.col(f"new.{S.SEQ}") > F.col(f"old.{S.SEQ}")))
    both = F.array(F.struct(F.lit(1).alias("weight"), F.col("new").alias("event")), F.struct(F.lit(-1).alias("weight"), F.col("old").alias("event")))
    changes = replaced.select("ts", "job_id", "stored_at", F.inline(both)).where("event IS NOT NULL")
    return changes.select("ts", "job_id", "stored_at", "weight", *[f"event.{name}" for name in carried])


def report_history(raw: DataFrame, arrivals: DataFrame) -> DataFrame:
    """One row per funnel row and unbroken period in which its six measures stay the same.

    valid_from is included, valid_to is not; it is NULL while the figures still hold.  A funnel row that has
    lost all its events has no row until it gets new ones.
    """
    rows = bucket_by_hour(fill_defaults(filter_event_type(stored_changes(raw, arrivals).where("job_id IS NOT NULL"))))
    cost = F.when(F.col("custom_track") == S.CLICK, exact_bid(F.col("bid")))
    steps = rows.groupBy(*S.GRAIN, "stored_at").agg(
        F.sum(F.when(F.col("weight") > 0, cost).otherwise(-cost)).alias("spend"),
        F.sum(F.when(cost.isNotNull(), F.col("weight"))).alias("costs"),
        *[F.sum(F.when(F.col("custom_track") == track, F.col("weight"))).alias(name) for name, track in COUNTS.items()],
    )
    order = Window.partitionBy(*S.GRAIN).orderBy("stored_at")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = steps.select(*S.GRAIN, "stored_at", *[F.sum(name).over(so_far).alias(name) for name in ("spend", "costs", *COUNTS)])
    spend = F.when(F.col("costs") > 0, F.col("spend").cast("double"))
    states = totals.select(
        *S.GRAIN, F.col("stored_at").alias("valid_from"), (spend / F.col("costs")).alias("bid_set"), spend.alias("spend_hour"),
        *[F.nullif(F.col(name), F.lit(0)).alias(name) for name in COUNTS],
    )
    order = Window.partitionBy(*S.GRAIN).orderBy("valid_from")
    last = states.withColumn("last", F.lag(F.struct("valid_from", *S.FUNNEL_MEASURES)).over(order))
    changed = reduce(or_, [differs(F.col(name), F.col(f"last.{name}"), name in ("bid_set", "spend_hour")) for name in S.FUNNEL_MEASURES])
    periods = last.where(F.col("last").isNull() | changed).withColumn("valid_to", F.lead("valid_from").over(order))
    return periods.where(F.coalesce(*COUNTS).isNotNull()).select(*S.GRAIN, "valid_from", "valid_to", *S.FUNNEL_MEASURES)
