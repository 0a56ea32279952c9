"""A mix of sources in given proportions: balanced sampling of documents by the cube method."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.tables import staged
from adfunnel.operators.joins import small_side_join

# Documents that one task balances at once.
PART_ROWS = 100_000
# Smallest documents of a part that are decided last.
RESERVE = 300
# Documents of a source whose choice is left to the end, where all ways to round them are compared.
LANDING = 12
NEARLY = 1e-9


def source_targets(sizes: DataFrame, total_share: float, most: float) -> DataFrame:
    """Columns (source, source_size, target) for `sizes` (source, source_size, weight).

    Sources share `total_share` times all sizes by weight. None gets more than `most` times its size; what is
    above that is shared by the others, until none is above. Each pass settles the sources that are too small.
    """
    everything = sizes.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    level, full = 0.0, F.lit(False)
    while True:
        held, weight, many = sizes.agg(
            F.coalesce(F.sum(F.when(full, F.col("source_size"))), F.lit(0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)),
            F.count_if(full),
        ).first()
        level = max(0.0, total_share * everything - most * held) / weight if weight else level
        above = F.col("weight") * level > most * F.col("source_size")
        if not weight or sizes.where(above).count() == many:
            return sizes.select("source", "source_size", F.least(F.col("weight") * level, most * F.col("source_size")).alias("target"))
        full = above


def _free(chances: np.ndarray) -> np.ndarray:
    return np.flatnonzero((chances > NEARLY) & (chances < 1 - NEARLY))


def _by_threes(chances: np.ndarray, sizes: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """The chances moved until at most two are open, three documents at a time, in the order given."""
    chances = chances.tolist()
    size, draws, held = sizes.astype(float).tolist(), random.random(2 * len(chances)).tolist(), []
    for i in range(len(chances)):
        if NEARLY < chances[i] < 1 - NEARLY:
            held.append(i)
        while len(held) == 3 or len(held) == 2 and size[held[0]] == size[held[1]]:
            a, b = size[held[0]], size[held[1]]
            c = size[held[2]] if len(held) == 3 else 0.0
            line = (1.0, -1.0, 0.0) if a == b else (c - b, a - c, b - a)
            up = down = np.inf
            for at, step in zip(held, line, strict=False):
                if step:
                    rise, fall = ((1 - chances[at]) / step, chances[at] / step) if step > 0 else (-chances[at] / step, (chances[at] - 1) / step)
                    up, down = min(up, rise), min(down, fall)
            move = up if draws.pop() * (up + down) < down else -down
            for at, step in zip(held, line, strict=False):
                chances[at] += move * step
            held = [at for at in held if NEARLY < chances[at] < 1 - NEARLY]
    return np.array(chances)


def _largest_first(chances: np.ndarray, sizes: np.ndarray, random: np.random.Generator, left: int) -> np.ndarray:
    """The chances moved until at most `left` (two or more) are open: the largest document moves, the others make up for it."""
    chances, stuck = chances.copy(), np.zeros(len(chances), bool)
    while True:
        at = _free(chances)
        if len(at) <= (left if left > 2 else 1) or stuck[at].all():
            return chances
        big = int(np.argmax(np.where(stuck[at], -1, sizes[at])))
        totals = np.vstack([np.ones(len(at)), sizes[at] / max(sizes[at].max(), 1)])
        # Those far from 0 and 1 make up for most of it.
        room = np.minimum(chances[at], 1 - chances[at]) ** 2
        room[big] = 0
        line = -room * (totals.T @ (np.linalg.pinv((totals * room) @ totals.T, rcond=1e-12) @ totals[:, big]))
        line[big] = 1.0
        if np.abs(totals @ line).max() > 1e-7:
            stuck[at[big]] = True
            continue
        moving = np.abs(line) > 1e-12
        at, line = at[moving], line[moving]
        up = (np.where(line > 0, 1 - chances[at], -chances[at]) / line).min()
        down = (np.where(line > 0, chances[at], chances[at] - 1) / line).min()
        move = up if random.random() * (up + down) < down else -down
        chances[at] = np.clip(chances[at] + move * line, 0, 1)


def flight(chances: np.ndarray, sizes: np.ndarray, random: np.random.Generator, left: int = 2) -> np.ndarray:
    """The chances moved until at most `left` are neither 0 nor 1; their sum and the expected size stay as they are.

    Each step moves open documents along a line that changes neither total, to one of its two ends, where one of
    them is decided. The end is drawn so that no document's chance changes on average. `sizes` fall. A large document hardly
    moves beside two small ones, so the RESERVE smallest wait to make up for those that are still open.
    """
    chances, early = chances.copy(), max(len(chances) - RESERVE, 0)
    chances[:early] = _by_threes(chances[:early], sizes[:early], random)
    late = _free(chances)
    chances[late] = _largest_first(chances[late], sizes[late], random, left)
    return chances


def landing(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The last open chances rounded so that the size changes least, and the number of documents by less than one."""
    at, found = _free(chances), np.round(chances)
    if len(at):
        ways = (np.arange(1 << len(at))[:, None] >> np.arange(len(at)) & 1).astype(float)
        off = ways - chances[at]
        found[at] = ways[np.argmin(np.abs(off @ sizes[at]) + np.where(np.abs(off.sum(1)) < 1, 0, sizes.sum() + 1))]
    return found


def balanced_sample(docs: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """`docs` (stratum, size, chance and others) with chances of 0 or 1: each stratum's rows and size stay as expected.

    Parts of a stratum are balanced by themselves, the largest documents first. What they leave open, at most two
    documents each, is balanced again in larger parts, until a stratum has one part; there the last few are rounded.
    """
    columns = docs.columns
    others = [name for name in columns if name != "chance"]

    def balance(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), *((name, "ascending") for name in others if name != "size")])
        sizes = table["size"].to_numpy()
        random = np.random.default_rng([abs(table[name][0].as_py()) for name in ("stratum", "part")])
        last = table["last"][0].as_py()
        moved = flight(table["chance"].to_numpy(), sizes, random, LANDING if last else 2)
        moved = landing(moved, sizes) if last else moved
        return table.set_column(table.schema.get_field_index("chance"), "chance", pa.array(moved)).select(columns)

    rows, decided = docs, []
    parts = -(-(rows.groupBy("stratum").count().agg(F.max("count")).first()[0] or 1) // part_rows)
    while True:
        dealt = rows.withColumns({"part": F.pmod(F.xxhash64(*others), F.lit(parts)), "last": F.lit(parts == 1)})
        moved = staged(dealt.groupBy("stratum", "part").applyInArrow(balance, docs.schema), "balanced")
        still = F.col("chance").between(NEARLY, 1 - NEARLY)
        decided.append(moved.where(~still))
        if parts == 1:
            return reduce(DataFrame.unionByName, decided)
        rows, parts = moved.where(still), -(-2 * parts // part_rows)


def mix_sources(docs: DataFrame, size: Column, weights: DataFrame, total_share: float, most: float) -> DataFrame:
    """Columns (doc_id, source, size, source_size, target, copies, taken) of every row of `docs` (doc_id, source).

    `weights` has one row (source, weight) for each source, null included; sources without one get nothing. The
    mix has `total_share` times the size of all documents, shared by weight, but no source more than `most` times
    its own size. A document is taken `copies` times: the whole part of its source's rate, and once more for the
    documents that a balanced sample chooses. `taken` is their size. So a source's taken size comes as near to its
    target as a few of its smallest documents allow, and its number of documents to within one. Null sizes count as 0.
    Repeated rows are documents of their own; an empty table gives no rows; the same table gives the same mix.
    """
    sized = docs.select("doc_id", "source", F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    # Equal rows are told apart by their number among the equals, so that the mix does not depend on the table's files.
    counted = staged(sized.groupBy("doc_id", "source", "size").agg(F.count("*").alias("n")), "sizes")
    totals = counted.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    known = totals.join(weights.select(F.col("source").alias("_name"), "weight"), F.col("source").eqNullSafe(F.col("_name")), "left")
    shares = staged(known.select("source", "source_size", F.coalesce("weight", F.lit(0.0)).cast("double").alias("weight")), "source-sizes")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    # A rate within rounding of a whole number is that number.
    rates = source_targets(shares, total_share, most).withColumns({
        "stratum": F.xxhash64("source"), "whole": F.floor(rate + NEARLY), "chance": F.greatest(rate - F.floor(rate + NEARLY), F.lit(0.0)),
    })
    rates = staged(rates, "source-rates")
    rows = counted.select(F.xxhash64("source").alias("stratum"), "doc_id", "size", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("copy"))
    chances = small_side_join(rows, rates.select("stratum", "chance"), "stratum", "inner")
    chosen = balanced_sample(chances.where(F.col("chance") > NEARLY)).unionByName(chances.where(F.col("chance") <= NEARLY))
    copies = F.col("whole") + F.round("taken").cast("long")
    return small_side_join(chosen.withColumnRenamed("chance", "taken"), rates.drop("chance"), "stratum", "inner").select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken")
    )
