"""The raw event table: append-only Parquet files, partitioned by event_date.

A batch adds files and never changes stored ones, so a job that dies halfway loses nothing.
Readers resolve the raw key: `read` gives one current row per key, `versions` every stored
row for operators that take the keyed state themselves.  `compact` drops replaced versions.

The last arrival of a raw key is its current row.  Stream records arrive in the order of
broker time, stream partition and offset, whatever batch they come in; so the current rows do
not depend on how a stream was cut, and a batch written twice adds copies that change nothing.

Beside the table stands a log of the UTC hours that each batch touched.  A refresh reads there
what is new since its last run, however late a message was served, and which partitions hold an
hour: a few rows lie under another date than that of their ts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adfunnel import schemas as S
from adfunnel.functions.time import event_hour, utc_date
from adfunnel.operators.keyed import latest_per_key
from adfunnel.sources.files import Mark, has_data_files, notes_folder, observed
from adfunnel.sources.partitioned import PartitionedTable

TOUCHED_SCHEMA = "batch bigint, event_date date, dates date, hours int"


class RawTable:
    """A raw event table at `path`.  One writer at a time; refreshes may run meanwhile, but for `compact`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.table = PartitionedTable(spark, path, S.STORED_RAW_SCHEMA, "event_date", order="ts")
        notes = notes_folder(path)
        self.seq_mark, self.batch_mark, self.log_version = (Mark(spark, f"{notes}/{name}") for name in ("seq", "batch", "log"))
        self.notes = notes

    def versions(self) -> DataFrame:
        """All stored rows, replaced versions too, with the raw columns and their place of arrival."""
        return self.table.read()

    def read(self) -> DataFrame:
        """The current row of each raw key."""
        return latest_per_key(self.versions())

    def max_seq(self) -> int:
        """Largest _ingest_seq in the table, 0 for an empty one; found by a scan only where no writer noted it."""
        found = self.seq_mark.read()
        if found is None and self.table.exists():
            found = self.versions().agg(F.max(S.SEQ)).first()[0]
            self.seq_mark.save(found)
        return found or 0

    def _log_path(self) -> str:
        return f"{self.notes}/touched-{self.log_version.read() or 0}"

    def touched(self) -> DataFrame:
        """The log: per batch, the UTC (dates, hours) of its rows and the event_date they are stored under."""
        path = self._log_path()
        return self.spark.read.schema(TOUCHED_SCHEMA).parquet(path) if has_data_files(self.spark, path) else self.spark.createDataFrame([], TOUCHED_SCHEMA)

    def touched_since(self, batch: int | None) -> tuple[list[tuple], int | None]:
        """The (date, hour) pairs that batches after `batch` touched, all without one, and the last batch's number."""
        rows = self.touched().where(F.col("batch") > (batch or 0)).groupBy("dates", "hours").agg(F.max("batch")).collect()
        return sorted((row[0], row[1]) for row in rows), max((row[2] for row in rows), default=batch)

    def read_hours(self, hours: list[tuple]) -> DataFrame:
        """Stored rows of the partitions that hold the given UTC (date, hour) pairs of ts, replaced versions too."""
        days = sorted({day for day, _ in hours})
        stored = self.touched().where(F.col("dates").isin(days)).select("event_date").distinct().collect()
        return self.versions().where(F.col("event_date").isin([row[0] for row in stored]))

    def append(self, rows: DataFrame) -> list[tuple]:
        """Add rows as they are and log them; returns the (date, hour) pairs they touch.

        `rows` is read once: its hours are noted while it is written.  If this fails, append the same rows again.
        """
        seen = Observation()
        placed = {name: F.lit(None) for name in S.PLACE if name not in rows.columns}
        stored = rows.withColumns(placed).select([F.col(f.name).cast(f.dataType) for f in S.STORED_RAW_SCHEMA])
        hour = F.struct("event_date", utc_date(F.col("ts")).alias("dates"), event_hour(F.col("ts")).alias("hours"))
        self.table.write(stored.observe(seen, F.max(S.SEQ).alias("high"), F.collect_set(hour).alias("hours")), "append")
        hours = observed(seen, "hours", [])
        if not hours:
            return []
        self.seq_mark.raise_to(observed(seen, "high"))
        # The number is taken before it is used, so no later batch can share one that a refresh has read.
        batch = (self.batch_mark.read() or 0) + 1
        self.batch_mark.save(batch)
        self.spark.createDataFrame([(batch, *row) for row in hours], TOUCHED_SCHEMA).coalesce(1).write.mode("append").parquet(self._log_path())
        return sorted({(row.dates, row.hours) for row in hours})

    def merge(self, batch: DataFrame) -> list[tuple]:
        """Add parsed, valid messages; the last arrival per raw key is its current row.

        `batch` holds the 29 stored columns.  Stream records (timestamp, partition, offset) are numbered by
        their broker time, in microseconds; rows without these columns come after all that is stored, in the
        order of the columns of `schemas.PLACE`.  Returns the (date, hour) pairs of the batch's event times.
        """
        if "timestamp" in batch.columns:
            place = {"_source": F.lit(None), "_partition": F.col("partition"), "_offset": F.col("offset")}
            return self.append(batch.withColumns({S.SEQ: F.coalesce(F.unix_micros("timestamp"), F.lit(0)), **place}))
        return self.append(batch.withColumn(S.SEQ, F.lit(self.max_seq() + 1)))

    def compact(self) -> None:
        """Rewrite every partition to one row per raw key, and the log to one file.  No other job may run meanwhile."""
        self.table.replace(latest_per_key(self.versions(), keep_place=True))
        version = (self.log_version.read() or 0) + 1
        folded = self.touched().groupBy("event_date", "dates", "hours").agg(F.max("batch").alias("batch"))
        folded.coalesce(1).write.mode("overwrite").parquet(f"{self.notes}/touched-{version}")
        self.log_version.save(version)
