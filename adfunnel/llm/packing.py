"""Batches of documents of similar length, with bucket boundaries that minimise padding."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.llm.tables import staged

# Lengths are exact up to this number; above it they are rounded up to as many steps per power of two.
GRID = 2048
# Parts in which a bucket's rows are numbered, at least, and the rows of one part that more parts aim at.
PARTS, PART_ROWS = 512, 1_000_000


def word_count(text: Column) -> Column:
    """Words parted by ASCII white space, plus one end token; a null text has the end token only."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long") + 1


def grid_length(length: Column) -> Column:
    """The length, rounded up by less than 2/GRID above GRID, so that a histogram stays small for any text."""
    step = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(length.cast("double"))) - int(np.log2(GRID)) + 1, F.lit(0))).cast("long")
    return (F.ceil(length / step) * step).cast("long")


def optimal_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """At most `buckets` upper bounds for which padding each length to its bound costs least.

    `lengths` rise; `counts` are their rows. Dynamic programming over the last length of each bucket;
    the best start of a bucket never falls as its end rises, so each row is solved by halving.
    """
    size = len(lengths)
    rows = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    best = np.concatenate([[0.0], np.full(size, np.inf)])
    starts = []
    for _ in range(min(buckets, size)):
        cost, start = np.full(size + 1, np.inf), np.zeros(size + 1, int)
        cost[0] = 0
        todo = [(1, size, 0, size - 1)]
        while todo:
            low, high, first, last = todo.pop()
            if low > high:
                continue
            end = (low + high) // 2
            at = np.arange(first, min(last, end - 1) + 1)
            padded = best[at] + lengths[end - 1] * (rows[end] - rows[at])
            k = int(np.argmin(padded))
            cost[end], start[end] = padded[k], at[k]
            todo += [(low, end - 1, first, at[k]), (end + 1, high, at[k], last)]
        best = cost
        starts.append(start)
    bounds, end = [], size
    for start in reversed(starts):
        if end:
            bounds.append(int(lengths[end - 1]))
            end = start[end]
    return bounds[::-1]


def pack(docs: DataFrame, length: Column, token_budget: int, buckets: int = 32) -> DataFrame:
    """Columns (doc_id, n_tokens, bucket_length, batch, slot) of every row of `docs`.

    `length` gives a row's tokens (null and less than 1 count as 1). A batch holds rows of one bucket, each
    padded to bucket_length, `token_budget` tokens at most; a longer row has a batch of its own, so nothing
    is cut. batch is `<bucket_length>-<number>`; slot counts from 0. Every batch of a bucket but its last
    is full. Rows are numbered in parts dealt by a hash of id and length and the parts' counts are added up,
    so no task sees a whole bucket. An empty table gives no rows.
    """
    rows = docs.select("doc_id", F.greatest(F.coalesce(length, F.lit(1)), F.lit(1)).cast("long").alias("n_tokens"))
    rows = staged(rows.withColumn("grid", grid_length(F.col("n_tokens"))), "lengths")
    histogram = rows.groupBy("grid").count().orderBy("grid").toPandas()
    if histogram.empty:
        bounds = [1]
    else:
        bounds = optimal_boundaries(histogram["grid"].to_numpy(), histogram["count"].to_numpy(), buckets)
    parts = max(PARTS, int(histogram["count"].sum()) // PART_ROWS)
    bucket = F.element_at(F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound >= F.col("grid")), 1).cast("long")
    rows = rows.select(
        "doc_id", "n_tokens", bucket.alias("bucket_length"), F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(parts)).alias("part")
    )
    rank = Window.partitionBy("bucket_length", "part").orderBy("n_tokens", "doc_id")
    earlier = Window.partitionBy("bucket_length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        rows.groupBy("bucket_length", "part")
        .agg(F.count("*").alias("rows"))
        .select("bucket_length", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    )
    number = F.col("before") + F.col("rank") - 1
    capacity = F.greatest(F.lit(1).cast("long"), F.floor(F.lit(token_budget) / F.col("bucket_length")))
    return (
        rows.withColumn("rank", F.row_number().over(rank))
        .join(before, ["bucket_length", "part"])
        .select(
            "doc_id",
            "n_tokens",
            "bucket_length",
            F.concat_ws("-", "bucket_length", F.floor(number / capacity)).alias("batch"),
            F.pmod(number, capacity).alias("slot"),
        )
    )
