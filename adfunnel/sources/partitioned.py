"""File tables partitioned by a date, whose dates are replaced without ever losing rows.

Spark replaces a partition by deleting its files and moving new ones in.  A job that dies in
between would leave the date empty.  So the new rows of all replaced dates are written to the
shared checkpoint folder first, and a note beside the table names them.  From then on readers
take those dates from there.  The partitions are replaced next, and the note is cleared last;
where it still stands, the next writer repeats the replacement.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.session import scratch_path
from adfunnel.sources.files import Note, has_data_files, notes_folder


class PartitionedTable:
    """A table of files at `path` with the columns of `schema`, partitioned by its date column `day`.

    One writer at a time.  Files are sorted by `order`, if given, so that readers can skip parts of them.
    `fmt` and `options` name another file format than Parquet.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, day: str, order: str | None = None,
                 fmt: str = "parquet", options: dict | None = None):
        self.spark, self.path, self.schema, self.day, self.order = spark, path.rstrip("/"), schema, day, order
        self.fmt, self.options = fmt, options or {}
        self.swap = Note(spark, f"{notes_folder(path)}/swap")

    def exists(self) -> bool:
        return bool(self.swap.read()) or has_data_files(self.spark, self.path)

    def _load(self, path: str) -> DataFrame:
        rows = self.spark.read.format(self.fmt).options(**self.options).schema(self.schema).load(path)
        return rows.select(*self.schema.names)

    def _staged(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path)

    def read(self) -> DataFrame:
        """All rows; an absent table reads as empty."""
        swap = json.loads(self.swap.read() or "null")
        stored = self._load(self.path) if has_data_files(self.spark, self.path) else self.spark.createDataFrame([], self.schema)
        if swap is None:
            return stored
        if swap["days"] is None:
            return self._staged(swap["rows"])
        replaced = F.coalesce(F.col(self.day).cast("string").isin(swap["days"]), F.lit(False))
        return stored.where(~replaced).unionByName(self._staged(swap["rows"]))

    def write(self, rows: DataFrame, mode: str, only_days: bool = True) -> None:
        """Write `rows` into their partitions.

        `mode` is that of Spark's writer; with `only_days` an overwrite leaves dates without new rows as they are.
        An overwrite gathers each date's rows first; adaptive execution sizes the files and splits a hot date. Appended
        rows are not moved between machines: each task adds a file to every date that it has rows of.
        """
        if mode != "append":
            rows = rows.hint("rebalance", self.day)
        if self.order:
            rows = rows.sortWithinPartitions(self.day, self.order)
        writer = rows.write.format(self.fmt).options(**self.options).mode(mode)
        writer.option("partitionOverwriteMode", "dynamic" if only_days else "static").partitionBy(self.day).save(self.path)

    def replace(self, rows: DataFrame, days: list[dt.date] | None = None) -> None:
        """Make `rows` the whole content of `days`, or of the table.  They may be computed from the table."""
        rows = rows.select(*self.schema.names)
        if not self.exists():
            self.write(rows, "overwrite", only_days=False)
            return
        path = scratch_path(self.spark, "replacement")
        rows.write.option("compression", "zstd").parquet(path)
        self.finish()
        self.swap.save(json.dumps({"rows": path, "days": None if days is None else [day.isoformat() for day in days]}))
        self.finish()

    def finish(self) -> None:
        """Carry out a replacement that was announced, if one is left."""
        swap = json.loads(self.swap.read() or "null")
        if swap is None:
            return
        rows, days = self._staged(swap["rows"]), swap["days"]
        self.write(rows, "overwrite", only_days=days is not None)
        if days:
            filled = {row[0] for row in rows.select(F.col(self.day).cast("string")).distinct().collect()}
            empty = self.spark.createDataFrame([], T.StructType([f for f in self.schema.fields if f.name != self.day]))
            for day in set(days) - filled:
                empty.write.format(self.fmt).options(**self.options).mode("overwrite").save(f"{self.path}/{self.day}={day}")
        self.swap.save("")
