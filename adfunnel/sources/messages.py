"""Publishing raw events as tracking messages.

A message is one JSON object with the 28 fields as strings, JSON null for a missing
value, and ts written 'yyyy-MM-dd HH:mm:ss' in UTC (with a fraction only when the time
is not a whole second).  Parsing a message gives back the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel import schemas as S


def format_event_time(ts):
    """ts as 'yyyy-MM-dd HH:mm:ss', plus '.ffffff' when it has a fraction of a second."""
    whole = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    fraction = F.unix_micros(ts) % 1_000_000
    return F.when(fraction == 0, whole).otherwise(F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS"))


def encode_events(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """event_date, ts, job_id and value: the UTF-8 JSON text of each row's message (plus `keep` columns)."""
    fields = [format_event_time(F.col("ts")).alias("ts") if f == "ts" else F.col(f) for f in S.EVENT_FIELDS]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return rows.select("event_date", "ts", "job_id", value.alias("value"), *(keep or []))


def as_records(encoded: DataFrame, order: str, published_at, partition: int = 0) -> DataFrame:
    """Messages as stream records (partition, offset, timestamp, value), offsets rising with `order`."""
    return encoded.select(
        F.lit(partition).cast("int").alias("partition"),
        F.col(order).cast("bigint").alias("offset"),
        F.lit(published_at).cast("timestamp").alias("timestamp"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
    )


def write_messages(encoded: DataFrame, target: str, fmt: str = "text", **options: str) -> None:
    """Send messages to a Kafka topic (`fmt="kafka"`, pass `topic` and servers) or write them to a folder."""
    if fmt == "kafka":
        values = encoded.select(F.col("value").cast("string").alias("value"))
        writer = values.write.format("kafka")
        for key, value in options.items():
            writer = writer.option(key, value)
        writer.option("topic", target).save()
    else:
        rows = encoded.select("value") if fmt == "text" else encoded
        rows.write.mode("errorifexists").format(fmt).save(target)
