"""Shards of bounded size by extendible hashing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.tables import staged, unused_name
from adfunnel.operators.joins import small_side_join

HASH_BITS = 60
# Bits by which the directory may grow in one pass: 2^12 counters for each bucket that is split.
STEP_BITS = 12


def _bits(number: Column) -> Column:
    """A number's hash as text of binary digits."""
    return F.lpad(F.bin(F.shiftrightunsigned(F.xxhash64(number), 64 - HASH_BITS)), HASH_BITS, "0")


def _directory(rows: DataFrame, start: int, end: int, limit: int) -> DataFrame:
    """Columns (deep, shard, shard_bytes): the bucket of each `end`-bit prefix that lies in one that fits.

    A bucket is the shortest prefix, from `start` bits on, whose rows fit the limit: the ones above it
    were too large and split. Bytes are summed per `end`-bit prefix first, so rows shuffle as counters.
    """
    deep = rows.groupBy(F.substring("bits", 1, end).alias("deep")).agg(F.sum("size").alias("size"))
    lengths = F.sequence(F.lit(start), F.lit(end))
    paths = deep.select("deep", "size", F.explode(lengths).alias("length")).withColumn(
        "shard", F.substring(F.col("deep"), F.lit(1), F.col("length"))
    )
    fitting = paths.groupBy("shard").agg(F.sum("size").alias("shard_bytes")).where(F.col("shard_bytes") <= limit)
    return (
        paths.join(fitting, "shard")
        .groupBy("deep")
        .agg(F.min(F.struct("length", "shard", "shard_bytes")).alias("found"))
        .select("deep", "found.shard", "found.shard_bytes")
    )


def assign_shards(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Columns (doc_id, n_bytes, shard, shard_bytes) of every row of `docs` (doc_id, text).

    `shard` is the binary prefix that names the bucket; the empty prefix holds everything if that fits.
    n_bytes is the UTF-8 length of the text, 0 for null. Every shard holds at most `max_bytes`, except
    that a row above the limit has a shard of its own. Rows with the same id share all bits of its hash;
    if they don't fit together, the bits of a row number part them.
    """
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size"))
    rows = sized.withColumn("bits", _bits(F.coalesce("doc_id", F.lit(0))))
    alone = rows.where(F.col("size") > max_bytes)
    left = rows.where(F.col("size") <= max_bytes)
    number = F.bin(F.monotonically_increasing_id())
    placed = [alone.select("doc_id", "size", F.concat_ws("-", "bits", number).alias("shard"), F.col("size").alias("shard_bytes"))]
    start, known = 0, HASH_BITS
    while True:
        end = start + STEP_BITS
        found = staged(_directory(left, start, end, max_bytes), "shard-directory")
        dealt = left.withColumn("deep", F.substring("bits", 1, end)).join(found, "deep", "left")
        placed.append(dealt.where("shard IS NOT NULL").select("doc_id", "size", "shard", "shard_bytes"))
        left = dealt.where("shard IS NULL").select("doc_id", "size", "bits")
        if left.isEmpty():
            break
        left, start = staged(left, "shard-rest"), end
        if start == known:
            left, known = staged(left.withColumn("bits", F.concat("bits", _bits(F.monotonically_increasing_id()))), "shard-rest"), known + HASH_BITS
    return reduce(DataFrame.unionByName, placed).withColumnRenamed("size", "n_bytes")


def write_shards(docs: DataFrame, max_bytes: int, path: str) -> None:
    """Write every row of `docs` (text and others) with all its columns, as one folder of Parquet files per shard.

    The folders are partitions of `_shard`, the shard's name after an `s`. Rows are dealt by a number of their own, so
    missing and repeated ids don't matter. `docs` is read twice and must give the same rows, as a stored table does.
    Texts are shuffled once, into their shards: each row finds its shard by its leading bits in the list of shards.
    """
    number, bits, shard = (unused_name(docs, name) for name in ("_number", "_bits", "_found"))
    rows = docs.withColumn(number, F.monotonically_increasing_id())
    shards = assign_shards(rows.select(F.col(number).alias("doc_id"), "text"), max_bytes)
    names = staged(shards.where(F.col("n_bytes") <= max_bytes).select("shard").distinct(), "shard-names")
    # A row above the limit, or one whose bits ran out, has a shard of its own.
    own = F.concat_ws("-", bits, F.bin(number))
    fits = F.coalesce(F.octet_length("text"), F.lit(0)) <= max_bytes
    dealt = rows.withColumn(bits, _bits(F.col(number))).withColumn(shard, F.when(~fits, own))
    for length in sorted(row[0] for row in names.select(F.length("shard")).distinct().collect()):
        prefix = unused_name(dealt, "_prefix")
        named = names.where(F.length("shard") == length).select(F.col("shard").alias(prefix))
        joined = small_side_join(dealt, named, F.substring(bits, 1, length) == F.col(prefix), "left")
        dealt = joined.withColumn(shard, F.coalesce(shard, prefix)).drop(prefix)
    placed = dealt.withColumn("_shard", F.concat(F.lit("s"), F.coalesce(F.col(shard), own)))
    placed.drop(number, bits, shard).repartition("_shard").write.partitionBy("_shard").parquet(path)


def stored_shards(spark: SparkSession, path: str) -> DataFrame:
    """Columns (doc_id, n_bytes, shard, shard_bytes) of every row in written shards."""
    name = F.substring(F.col("_shard").cast("string"), F.lit(2), F.length("_shard")).alias("shard")
    rows = spark.read.option("basePath", path).parquet(path).select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), name)
    return rows.join(rows.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes")), "shard").select("doc_id", "n_bytes", "shard", "shard_bytes")
