"""Streaming hourly funnel kept current from the message stream.

Each micro-batch merges its valid messages into the keyed raw table (a replaced event's
old row is gone), then recomputes the funnel of every hour the batch touched from the
current raw rows of those hours and replaces those hours in the funnel table.  A late
message updates its hour whenever it arrives; nothing is dropped for lateness.  Key
state is the raw table, aggregate state the funnel table, offsets the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel import schemas as S
from adfunnel.operators.funnel import funnel_rows, hourly_funnel
from adfunnel.operators.parsing import classify
from adfunnel.plans.refresh import rows_of_hours
from adfunnel.sources.partitioned import PartitionedTable
from adfunnel.sources.raw_store import RawTable

FUNNEL_SCHEMA = T.StructType([
    T.StructField("job_id", T.StringType()), T.StructField("date", T.DateType()), T.StructField("hour", T.IntegerType()),
    T.StructField("publisher_id", T.StringType()), T.StructField("campaign_id", T.StringType()),
    T.StructField("group_id", T.StringType()), T.StructField("bid_set", T.DoubleType()),
    T.StructField("spend_hour", T.DoubleType()), T.StructField("clicks", T.LongType()),
    T.StructField("conversions", T.LongType()), T.StructField("qualified", T.LongType()),
    T.StructField("unqualified", T.LongType()),
])
FUNNEL_COLUMNS = [f.name for f in FUNNEL_SCHEMA.fields]


class FunnelTable:
    """Hourly funnel rows partitioned by date."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = PartitionedTable(spark, path, FUNNEL_SCHEMA, "date")

    def read(self) -> DataFrame:
        return self.table.read()

    def replace_hours(self, touched: list, fresh: DataFrame) -> None:
        """Replace the rows of the touched (date, hour) pairs by `fresh`."""
        hours = self.spark.createDataFrame(touched, "date date, hour int")
        dates = sorted({t[0] for t in touched})
        kept = self.read().where(F.col("date").isin(dates)).join(F.broadcast(hours), ["date", "hour"], "left_anti")
        self.table.replace(kept.select(*FUNNEL_COLUMNS).unionByName(fresh), dates)


class FunnelBatch:
    """foreachBatch function: merge the batch into the raw table, then refresh the hours it touched."""

    def __init__(self, raw: RawTable, funnel: FunnelTable):
        self.raw = raw
        self.funnel = funnel

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        valid = classify(batch, S.ARRIVAL_ORDER).where(F.col("_reject").isNull()).select(*S.ARRIVAL_ORDER, *S.TRACKING_COLUMNS)
        touched = self.raw.merge(valid)
        if not touched:
            return
        fresh = hourly_funnel(funnel_rows(rows_of_hours(self.raw.read_hours(touched), touched)))
        self.funnel.replace_hours(touched, fresh)


def stream_hourly_funnel(messages: DataFrame, raw: RawTable, funnel: FunnelTable, checkpoint: str,
                         available_now: bool = True, processing_time: str | None = None):
    """Start the streaming funnel; with `available_now` it drains the stream and stops."""
    writer = messages.writeStream.foreachBatch(FunnelBatch(raw, funnel)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
