"""Budget alerts from the message stream: the moment when a campaign's click spend for a day reaches its budget.

Each micro-batch adds its messages to the raw table, which keeps every version of an event with its place in the
stream.  The days that the batch touched are then gone through in stream order, so an alert does not depend on how
the stream was cut into batches, nor on a restart: events are in the raw table, alerts in theirs, positions in the
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel import schemas as S
from adfunnel.functions.bids import exact_bid
from adfunnel.functions.time import utc_date
from adfunnel.operators.parsing import valid_tracking
from adfunnel.sources.partitioned import PartitionedTable
from adfunnel.sources.raw_store import RawTable

ALERT_SCHEMA = T.StructType([
    T.StructField("campaign_id", T.StringType()), T.StructField("dates", T.DateType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("alerted_at", T.TimestampType()), T.StructField("spend", T.DoubleType()),
])
POSITION = [S.SEQ, "_partition", "_offset"]


def _with_earlier(rows: DataFrame, key: list[str], value: str, total) -> DataFrame:
    """Adds `inside` and `earlier`: `total` of `value` over the key's previous rows of the same minute, and of all minutes before.

    Rows are ordered within a minute first, so that a key with very many rows is not ordered in one task.
    """
    in_minute = Window.partitionBy(*key, "minute").orderBy(*POSITION).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*key).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = rows.groupBy(*key, "minute").agg(total(value).alias("all"))
    earlier = minutes.select(*key, "minute", total("all").over(before).alias("earlier")).where("earlier IS NOT NULL")
    return rows.withColumn("inside", total(value).over(in_minute)).join(earlier, [*key, "minute"], "left")


def budget_crossings(versions: DataFrame, budget: float) -> DataFrame:
    """The first message after which each campaign's spend for a day was at least `budget`, and the spend then.

    `versions` are stored stream messages, replaced ones too.  A message adds its click's bid and takes away that of the
    event it replaces.  Bids add up as exact decimal numbers.
    """
    click = F.when(F.col("custom_track") == S.CLICK, F.struct(F.coalesce("campaign_id", F.lit(S.MISSING_ID)).alias("campaign_id"), exact_bid(F.col("bid")).alias("cost")))
    rows = versions.select(*S.RAW_KEY, *POSITION, F.floor(F.col(S.SEQ) / 60_000_000).alias("minute"), F.struct(*POSITION, click.alias("click")).alias("event")).distinct()
    replaced = _with_earlier(rows, S.RAW_KEY, "event", F.max)

    def change(event: Column, sign: int) -> Column:
        return F.struct(event["click"]["campaign_id"].alias("campaign_id"), (event["click"]["cost"] * sign).alias("cost"))

    both = F.array(change(F.col("event"), 1), change(F.coalesce("inside", "earlier"), -1))
    changes = (
        replaced.select(utc_date(F.col("ts")).alias("dates"), "minute", *POSITION, F.inline(both))
        .where("campaign_id IS NOT NULL")
        .groupBy("campaign_id", "dates", "minute", *POSITION)
        .agg(F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(28,12)").alias("cost"))
    )
    # Sums keep all 12 places as long as their types leave room for a digit more.
    spend = F.col("cost") + F.coalesce("inside", F.lit(0)).cast("decimal(34,12)") + F.coalesce("earlier", F.lit(0)).cast("decimal(34,12)")
    reached = _with_earlier(changes, ["campaign_id", "dates"], "cost", F.sum).withColumn("spend", spend).where(F.col("spend") >= budget)
    first = reached.groupBy("campaign_id", "dates").agg(F.min(F.struct(*POSITION, "spend")).alias("first"))
    return first.select(
        "campaign_id", "dates", F.col("first._partition").cast("int").alias("partition"), F.col("first._offset").alias("offset"),
        F.timestamp_micros(f"first.{S.SEQ}").alias("alerted_at"), F.col("first.spend").cast("double").alias("spend"),
    )


class AlertBatch:
    """foreachBatch function: store the batch's messages, then renew the alerts of the days they touch."""

    def __init__(self, raw: RawTable, alerts: PartitionedTable, budget: float):
        self.raw, self.alerts, self.budget = raw, alerts, budget

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        touched = self.raw.merge(valid_tracking(batch, S.ARRIVAL_ORDER))
        if touched:
            days = sorted({day for day, _ in touched})
            versions = self.raw.read_hours(touched).where(utc_date(F.col("ts")).isin(days))
            self.alerts.replace(budget_crossings(versions, self.budget), days)


def alert_table(spark: SparkSession, path: str) -> PartitionedTable:
    """The table of alerts at `path`, partitioned by the day of the spend."""
    return PartitionedTable(spark, path, ALERT_SCHEMA, "dates")


def budget_alerts(messages: DataFrame, raw: RawTable, alerts: PartitionedTable, checkpoint: str, budget: float,
                  available_now: bool = True, processing_time: str | None = None):
    """Start the alert stream; with `available_now` it drains the stream and stops.

    An alert names the first message, in stream order, that brought the spend to the budget.  Later changes of the spend
    leave it as it is; only a message served late from before it can move it.  `raw` must hold messages of the stream alone.
    """
    writer = messages.writeStream.foreachBatch(AlertBatch(raw, alerts, budget)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
