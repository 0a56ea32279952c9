"""Streaming ingest: tracking messages to the keyed raw event table.

The source delivers records with partition, offset, timestamp and value (the layout of
a Kafka topic).  Each micro-batch is classified once: rejected messages are counted by
reason into a rejects table, valid ones are added to the raw table, where the last
arrival per raw key is the current row.  Offsets live in the checkpoint; a batch replayed after a
failure merges the same messages again, which leaves the same rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel import schemas as S
from adfunnel.operators.parsing import REJECT_REASONS, classify
from adfunnel.sources.raw_store import RawTable

KAFKA_COLUMNS = ["partition", "offset", "timestamp", "value"]


def read_event_stream(spark: SparkSession, source: str = "kafka", path: str | None = None,
                      starting: str = "latest", file_pattern: str | None = None, **options: str) -> DataFrame:
    """Subscribe to the message stream; records come unparsed with their position and arrival time.

    `source="kafka"` reads a topic (pass `kafka.bootstrap.servers` and `subscribe` as
    options); `starting` is Kafka's startingOffsets and applies to a first start only.
    Any file format (`parquet`, `json`, ...) reads a folder of stored records with the
    same four columns; a file source always starts with the files already present.
    """
    if source == "kafka":
        reader = spark.readStream.format("kafka").option("startingOffsets", starting)
        for key, value in options.items():
            reader = reader.option(key, value)
        return reader.load().select(*KAFKA_COLUMNS)
    reader = spark.readStream.schema(S.MESSAGE_SCHEMA).format(source)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


class IngestBatch:
    """The foreachBatch function of the ingest stream.

    Reject counts are written per (stream, batch) with partition overwrite, so a batch
    replayed after a failure replaces its own counts instead of adding them again.
    """

    def __init__(self, raw: RawTable, rejects_path: str | None = None, stream: str = "ingest"):
        self.raw = raw
        self.rejects_path = rejects_path
        self.stream = stream

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        classified = classify(batch, S.ARRIVAL_ORDER)
        if self.rejects_path:
            # Read twice: once to count, once to store.
            classified.persist()
        try:
            if self.rejects_path:
                counts = classified.where(F.col("_reject").isNotNull()).groupBy(F.col("_reject").alias("reason")).agg(
                    F.count(F.lit(1)).alias("messages"))
                tagged = counts.withColumns({"stream": F.lit(self.stream), "batch_id": F.lit(batch_id).cast("bigint")})
                (tagged.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                       .partitionBy("stream", "batch_id").parquet(self.rejects_path))
            valid = classified.where(F.col("_reject").isNull()).select(*S.ARRIVAL_ORDER, *S.TRACKING_COLUMNS)
            self.raw.merge(valid)
        finally:
            classified.unpersist()


def stream_ingest(messages: DataFrame, raw: RawTable, checkpoint: str, rejects_path: str | None = None,
                  available_now: bool = True, processing_time: str | None = None):
    """Start the ingest query; with `available_now` it drains what is there and stops.

    Returns the StreamingQuery (already finished for a bounded run).
    """
    # Reject counts are keyed by the checkpoint, which names the stream across restarts.
    tag = hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:16]
    writer = messages.writeStream.foreachBatch(IngestBatch(raw, rejects_path, tag)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Total rejected messages per reason over all batches; every reason appears."""
    from adfunnel.sources.files import has_data_files

    if has_data_files(spark, path):
        stored = spark.read.parquet(path).groupBy("reason").agg(F.sum("messages").alias("messages"))
        reasons = spark.createDataFrame([(r,) for r in REJECT_REASONS], "reason string")
        return reasons.join(stored, "reason", "left").select("reason", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"))
    return spark.createDataFrame([(r, 0) for r in REJECT_REASONS], "reason string, messages bigint")
