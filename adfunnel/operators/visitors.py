"""What visitors did: visits, the channel that led to a conversion, and forgetting those long gone.

One visitor id can hold a large share of all events (a crawler, an empty id).  Rows are ordered
within a visitor's hour first; only what an hour amounts to is then ordered within the visitor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfunnel import schemas as S
from adfunnel.functions.bids import bid_value
from adfunnel.operators.joins import small_side_join
from adfunnel.operators.keyed import latest_per_key

TAGS = ["utm_source", "utm_medium", "utm_campaign"]
IDENTIFIERS = ["uid", "id", "ua"]


def _visit_number(order, started: str, ended: str, gap_minutes: int):
    """Running number of the visit that a row belongs to: it rises where more than the gap has passed."""
    idle = F.unix_micros(started) - F.unix_micros(F.lag(ended).over(order))
    return F.when(idle > gap_minutes * 60_000_000, 1).otherwise(0)


def visitor_sessions(raw: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit: events of a visitor with at most `gap_minutes` between one and the next.

    Every event type counts; rows without a uid are left out.
    """
    rows = latest_per_key(raw, carry=["uid", "custom_track", "rl"]).where("uid IS NOT NULL").withColumn("hour", F.date_trunc("hour", "ts"))
    in_hour = Window.partitionBy("uid", "hour").orderBy("ts", S.SEQ)
    parts = (
        rows.withColumn("new", _visit_number(in_hour, "ts", "ts", gap_minutes))
        .withColumn("part", F.sum("new").over(in_hour))
        .groupBy("uid", "hour", "part")
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            F.count(F.lit(1)).alias("events"),
            F.collect_set("job_id").alias("job_ids"),
            F.count_if(F.col("custom_track") == S.CLICK).alias("clicks"),
            F.count_if(F.col("custom_track") == S.CONVERSION).alias("conversions"),
            F.min(F.struct("ts", S.SEQ, "rl")).alias("first"),
        )
    )
    in_order = Window.partitionBy("uid").orderBy("started_at")
    return (
        parts.withColumn("new", _visit_number(in_order, "started_at", "ended_at", gap_minutes))
        .withColumn("visit", F.sum("new").over(in_order))
        .groupBy("uid", "visit")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("events").alias("events"),
            F.size(F.array_distinct(F.flatten(F.collect_list("job_ids")))).cast("bigint").alias("jobs"),
            F.sum("clicks").alias("clicks"),
            F.sum("conversions").alias("conversions"),
            F.min("first")["rl"].alias("entry_referrer"),
        )
        .drop("visit")
    )


def channel_attribution(raw: DataFrame) -> DataFrame:
    """Clicks, spend and conversions per traffic channel; a conversion counts for its visitor's last click before it.

    Conversions without such a click stand in one row with has_click = false.
    """
    current = latest_per_key(raw, carry=["uid", "custom_track", "bid", *TAGS])
    rows = current.where(F.col("custom_track").isin(S.CLICK, S.CONVERSION)).select(
        "uid", "ts", "custom_track", F.date_trunc("hour", "ts").alias("hour"), "bid",
        F.when(F.col("custom_track") == S.CLICK, F.struct("ts", S.SEQ, *TAGS)).alias("click"),
    )
    known = rows.where("uid IS NOT NULL")
    until_now = Window.partitionBy("uid", "hour").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    converted = known.withColumn("last", F.max("click").over(until_now)).where(F.col("custom_track") == S.CONVERSION)
    hours_before = Window.partitionBy("uid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    per_hour = known.groupBy("uid", "hour").agg(F.max("click").alias("latest"))
    earlier = per_hour.select("uid", "hour", F.max("latest").over(hours_before).alias("earlier")).where("earlier IS NOT NULL")
    credited = converted.join(earlier, ["uid", "hour"], "left").select(F.coalesce("last", "earlier").alias("click"))
    strangers = rows.where((F.col("custom_track") == S.CONVERSION) & F.col("uid").isNull()).select("click")

    tags = [F.col(f"click.{tag}").alias(tag) for tag in TAGS]
    has_click = F.col("click").isNotNull().alias("has_click")
    cost = bid_value(F.coalesce("bid", F.lit("0")))
    clicks = rows.where(F.col("custom_track") == S.CLICK).select(has_click, *tags, F.lit(1).alias("clicks"), cost.alias("spend"), F.lit(0).alias("conversions"))
    conversions = credited.unionByName(strangers).select(
        has_click, *tags, F.lit(0).alias("clicks"), F.lit(None).cast("double").alias("spend"), F.lit(1).alias("conversions")
    )
    return clicks.unionByName(conversions).groupBy("has_click", *TAGS).agg(
        F.sum("clicks").alias("clicks"), F.sum("spend").alias("spend"), F.sum("conversions").alias("conversions")
    )


def anonymise_inactive_visitors(raw: DataFrame, days: int = 7) -> DataFrame:
    """All raw rows; those of visitors not seen in the table's last `days` days lose uid, tracker id and user agent."""
    seen = raw.where("uid IS NOT NULL").groupBy("uid").agg(F.max("ts").alias("last_seen"))
    newest = raw.agg(F.max("ts")).scalar()
    gone = seen.where(F.unix_micros("last_seen") < F.unix_micros(newest) - days * 86_400_000_000).select("uid", F.lit(True).alias("_gone"))
    marked = small_side_join(raw, gone, "uid", "left")
    kept = {name: F.when(F.col("_gone").isNull(), F.col(name)) for name in IDENTIFIERS}
    return marked.withColumns(kept).select(*raw.columns)
