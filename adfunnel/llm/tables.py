"""Reading input tables, staging intermediate ones and splitting labelled rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.session import scratch_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


# Writing rows of several megabytes that are compressed already. By default, 100 rows at least share a page, and
# writers and readers keep buffers of a whole page's size beside the heap.
LARGE_ROWS = {"compression": "none", "parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "1", "parquet.block.size": str(8 << 20)}


def staged(df: DataFrame, name: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write a table to the cluster's shared checkpoint folder and read it back.

    Cuts the lineage: after the loss of an executor, later steps read files again instead of
    repeating the work that made them. `options` are those of the Parquet writer.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.options(**options or {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def rows_at_once(spark: SparkSession, rows: int) -> Iterator[None]:
    """Python tasks that run within get at most `rows` rows together, for rows of several megabytes."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, so that the result does not depend on a language's rules."""
    return F.translate(text, UPPER, LOWER)


def fold(key: Column, folds: int) -> Column:
    """Fold number of a row, from the CRC-32 of its key written as text."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, training: Column, rows: int) -> DataFrame:
    """Columns (doc_id, text, label) of at most `rows` labelled documents for which `training` holds.

    The ids are those with the smallest hash, so the sample is the same on each run, and are broadcast to find the
    texts. An id with several rows gives its first text in code-point order; one whose labels disagree gives none.
    """
    known = labels.where(F.col(label).isNotNull() & training).groupBy("doc_id").agg(F.min(label).cast("int").alias("label"), F.max(label).cast("int").alias("other"))
    chosen = known.where("label = other").drop("other").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def unused_name(docs: DataFrame, name: str) -> str:
    """A column name that `docs` does not have: `name`, with underscores after it if need be."""
    while name in docs.columns:
        name += "_"
    return name
