"""Backfill from JSON-lines files: one payload per line, ingested by the same rules as the stream.

A bounded file stream reads each line once (the checkpoint remembers the files read, so a
second run over the same files adds nothing).  Lines are ordered by file name, then
position in the file; a later line wins its raw key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel import schemas as S
from adfunnel.operators.parsing import valid_tracking
from adfunnel.sources.raw_store import RawTable


def with_line_order(lines: DataFrame) -> DataFrame:
    """Adds the position of each line: file name, split start and a number rising along the split."""
    return lines.select(
        F.input_file_name().alias("_source"),
        F.input_file_block_start().alias("_partition"),
        F.monotonically_increasing_id().alias("_offset"),
        F.col("value"),
    )


class LineBatch:
    def __init__(self, raw: RawTable):
        self.raw = raw

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.raw.merge(valid_tracking(with_line_order(batch), S.PLACE))


def ingest_text_files(spark: SparkSession, path: str, raw: RawTable, checkpoint: str) -> None:
    """Drain every line of the text files under `path` into the raw table, then stop."""
    lines = spark.readStream.text(path)
    query = lines.writeStream.foreachBatch(LineBatch(raw)).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()
