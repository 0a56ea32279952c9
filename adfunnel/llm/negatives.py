"""Hard negatives for training embeddings, from blocks of vectors ordered along a Hilbert curve."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.llm.tables import staged

# Dimensions that the curve runs through, and bits of each.
AXES, BITS = 8, 7
# Vectors of a block, and anchors that meet a block at once.
BLOCK, ANCHORS = 256, 256


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place along a Hilbert curve of grid cells, one row each, with coordinates of `bits` bits.

    Skilling, "Programming the Hilbert curve" (2004), for all rows at once.
    """
    x = cells.astype(np.int64).T.copy()
    step = 1 << (bits - 1)
    while step > 1:
        low = step - 1
        for i in range(len(x)):
            high = (x[i] & step) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
        step >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn, step = np.zeros_like(x[0]), 1 << (bits - 1)
    while step > 1:
        turn = np.where(x[-1] & step, turn ^ (step - 1), turn)
        step >>= 1
    x ^= turn
    place = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for axis in x:
            place = place << 1 | axis >> bit & 1
    return place


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Packed vectors as rows of doubles, in which sums of products of whole numbers are exact up to 2^53."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.int32).reshape(len(rows), -1).astype(float)


def packed_vectors(rows: DataFrame) -> DataFrame:
    """`rows` (id, label, vector) with the vectors as packed integers, in the order of a curve through their widest dimensions."""
    each = rows.select(F.posexplode("vector").alias("axis", "x"))
    # One row per dimension.
    spread = each.groupBy("axis").agg(F.min("x").alias("low"), F.max("x").alias("high"), F.stddev("x").alias("spread")).toPandas()
    spread = spread.sort_values(["spread", "axis"], ascending=[False, True]).head(AXES)
    axes, low = spread["axis"].to_numpy(int), spread["low"].to_numpy(float)
    width = np.maximum(spread["high"].to_numpy(float) - low, 1)

    @F.arrow_udf("struct<place:long,vector:binary>")
    def pack(vectors: pa.Array) -> pa.Array:
        x = np.array(vectors.to_pylist(), np.int32).reshape(len(vectors), -1)
        place = hilbert_index(((x[:, axes] - low) / width * ((1 << BITS) - 1)).astype(int)) if len(x) else np.zeros(0, int)
        return pa.StructArray.from_arrays([pa.array(place), pa.array([row.tobytes() for row in x], pa.binary())], ["place", "vector"])

    return rows.select("id", "label", pack("vector").alias("x")).select("id", "label", "x.*")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per BLOCK vectors: them, and the least and greatest value of each dimension."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK):
            part = batch.slice(first, BLOCK)
            x = np.frombuffer(b"".join(part["vector"].to_pylist()), np.int32).reshape(part.num_rows, -1)
            row = [number, part["id"].to_pylist(), part["label"].to_pylist(), x.tobytes(), x.min(0).tobytes(), x.max(0).tobytes()]
            yield pa.RecordBatch.from_pylist([dict(zip(("block", "ids", "labels", "vectors", "low", "high"), row, strict=True))], pa.schema(BLOCK_SHAPE))
            number += 1


BLOCK_SHAPE = [
    ("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.int64())), ("vectors", pa.binary()), ("low", pa.binary()), ("high", pa.binary()),
]


def bounds(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product that each vector can have with one between `low` and `high`, by interval arithmetic."""
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return up @ low + down @ high, up @ high + down @ low


def _best(scores: np.ndarray, ids: np.ndarray, wanted: np.ndarray, k: int) -> list[np.ndarray]:
    """For each row the places of its `k` best wanted scores, by falling score, then rising id."""
    masked = np.where(wanted, scores, -np.inf)
    if masked.shape[1] > k:
        least = np.partition(masked, -k, axis=1)[:, -k]
    else:
        least = np.full(len(masked), -np.inf)
    found = []
    for row, cut in zip(masked, least, strict=True):
        at = np.flatnonzero((row >= cut) & (row > -np.inf))
        found.append(at[np.lexsort((ids[at], -row[at]))][:k])
    return found


def _scan(blocks: DataFrame, asked: DataFrame, k: int, positive: bool) -> DataFrame:
    """The `k` best rows in each window of `asked` (group, windows), block by block where the bounds allow any.

    A window asks for scores from `least` to `most`, with the anchor's label or with another.
    """

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, low, high, group, windows in zip(*(batch[name] for name in ("block", "low", "high", "group", "bounds")), strict=True):
                vectors, least, most = (windows.values.field(i) for i in range(3))
                down, up = bounds(matrix(vectors), *(np.frombuffer(x.as_py(), np.int32).astype(float) for x in (low, high)))
                need = (up >= least.to_numpy()) & (down <= most.to_numpy())
                if need.any():
                    yield pa.RecordBatch.from_pydict({"block": pa.array([block.as_py()]), "group": pa.array([group.as_py()])})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, vectors, windows in zip(*(batch[name] for name in ("ids", "labels", "vectors", "windows")), strict=True):
                ids, labels, asks = ids.values.to_numpy(), labels.values.to_numpy(), pa.RecordBatch.from_struct_array(windows.values)
                scores = matrix(asks["vector"]) @ np.frombuffer(vectors.as_py(), np.int32).reshape(len(ids), -1).T.astype(float)
                same = asks["label"].to_numpy()[:, None] == labels
                wanted = (same & (asks["anchor"].to_numpy()[:, None] != ids)) if positive else ~same
                wanted &= (scores >= asks["least"].to_numpy()[:, None]) & (scores <= asks["most"].to_numpy()[:, None])
                some = np.flatnonzero(wanted.any(1))
                places = _best(scores[some], ids, wanted[some], k)
                rows = np.repeat(some, [len(at) for at in places])
                at = np.concatenate([*places, np.zeros(0, int)]).astype(int)
                yield pa.RecordBatch.from_pydict({
                    "anchor": asks["anchor"].take(pa.array(rows)), "about": asks["about"].take(pa.array(rows)),
                    "id": pa.array(ids[at]), "score": pa.array(scores[rows, at].astype(np.int64)),
                })

    zones = blocks.select("block", "low", "high")
    limits = asked.select("group", F.transform("windows", lambda w: F.struct(w["vector"], w["least"], w["most"])).alias("bounds"))
    pairs = staged(zones.crossJoin(limits).mapInArrow(chosen, "block long, group long"), "block-choice")
    met = pairs.join(blocks.select("block", "ids", "labels", "vectors"), "block").join(asked, "group")
    found = met.select("ids", "labels", "vectors", "windows").mapInArrow(compare, "anchor long, about long, id long, score long")
    # The best of each task come first, so that no anchor gathers rows of every block in one place.
    for parts in (["anchor", "about", F.pmod(F.xxhash64("id"), F.lit(64))], ["anchor", "about"]):
        rank = F.row_number().over(Window.partitionBy(*parts).orderBy(F.desc("score"), "id"))
        found = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return found


def _grouped(windows: DataFrame) -> DataFrame:
    """Windows (anchor, about, label, vector, least, most) in groups of about ANCHORS, which meet a block at once."""
    windows = staged(windows, "windows")
    groups = max(1, -(-windows.count() // ANCHORS))
    window = F.struct("anchor", "about", "label", "vector", F.col("least").cast("double").alias("least"), F.col("most").cast("double").alias("most"))
    return staged(windows.groupBy(F.pmod(F.xxhash64("anchor", "about"), F.lit(groups)).alias("group")).agg(F.collect_list(window).alias("windows")), "window-groups")


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """Columns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    `rows` has a unique long `id`, a `label` and a `vector` of whole numbers, all of one length; rows with a null in any of these are
    left out. A score is the inner product of two vectors; ties go to the smaller id. An anchor's positives are the best
    `positives` other rows with its label. For each of them the negatives are the best `negatives` rows with
    another label that score from `least` to `most` percent of what the positive does. An anchor without
    positives, or a positive without negatives, gives no rows, nor does an empty table.

    Vectors lie in blocks along a Hilbert curve, with the least and greatest value of each dimension. Interval
    arithmetic over them gives the range of scores that a window can find in a block; only blocks whose range meets
    a window are read. An anchor's own block sets a first limit for its positives.
    """
    whole = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull())
    asks = whole.select("id").where(is_anchor).withColumnRenamed("id", "anchor")
    if whole.isEmpty():
        return whole.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    packed = staged(packed_vectors(whole.select("id", F.col("label").cast("long").alias("label"), "vector")), "packed-vectors")
    shape = "block long, ids array<long>, labels array<long>, vectors binary, low binary, high binary"
    ordered = packed.repartitionByRange("place", "id").sortWithinPartitions("place", "id").select("id", "label", "vector")
    blocks = staged(ordered.mapInArrow(_blocks, shape), "vector-blocks")

    @F.arrow_udf("array<double>")
    def fifth(ids: pa.Array, labels: pa.Array, vectors: pa.Array) -> pa.Array:
        """For each row of a block the score of its last positive within the block, minus infinity if it has too few."""
        found = []
        for some, names, x in zip(ids, labels, vectors, strict=True):
            x, names = np.frombuffer(x.as_py(), np.int32).reshape(len(some), -1).astype(float), names.values.to_numpy()
            scores = np.where((names[:, None] == names) & ~np.eye(len(names), dtype=bool), x @ x.T, -np.inf)
            found.append(np.sort(scores, 1)[:, -positives] if len(names) >= positives else np.full(len(names), -np.inf))
        return pa.array(found, pa.list_(pa.float64()))

    near = blocks.select(F.explode(F.arrays_zip("ids", fifth("ids", "labels", "vectors").alias("least"))).alias("x")).select(F.col("x.ids").alias("anchor"), F.col("x.least").alias("least"))
    anchors = staged(asks.join(packed.select(F.col("id").alias("anchor"), "label", "vector"), "anchor"), "anchors")
    first = anchors.join(near, "anchor").select("anchor", F.lit(0).cast("long").alias("about"), "label", "vector", "least", F.lit(float("inf")).alias("most"))
    best = staged(_scan(blocks, _grouped(first), positives, True).select("anchor", F.col("id").alias("about"), "score"), "positives")
    # Whole scores between the two percentages of the positive's.
    window = [F.ceil(F.col("score") * least / 100).alias("least"), F.floor(F.col("score") * most / 100).alias("most")]
    second = best.join(anchors, "anchor").select("anchor", "about", "label", "vector", *window).where("least <= most")
    found = _scan(blocks, _grouped(second), negatives, False)
    return found.join(best.withColumnRenamed("score", "positive_score"), ["anchor", "about"]).select(
        F.col("anchor").alias("anchor_id"), F.col("about").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
