"""Keyed state of the append-only raw table.

The raw table only ever grows: a replaced event, a redelivered copy and a batch written
twice all add rows.  Its keyed state keeps, per raw key, the row with the largest
_ingest_seq.  The winner is chosen with one aggregate, `max(struct(seq, ...))`, which
Spark combines map-side before the shuffle: a key with millions of copies costs one
row per map task, never one task holding all of them.  Ties on _ingest_seq (exact
copies) resolve on the remaining columns, so the result is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel import schemas as S


def latest_per_key(raw: DataFrame, key: list[str] | None = None, carry: list[str] | None = None,
                   keep_place: bool = False) -> DataFrame:
    """One row per key: the row with the largest _ingest_seq, the last in its source among equals.

    `carry` names the non-key columns to keep (all by default); naming fewer keeps the
    scan and the shuffle narrow.  The columns of `schemas.PLACE`, where `raw` has them, order
    rows of equal _ingest_seq; the result has them only with `keep_place`.  Columns come back
    in the input's order.
    """
    key = list(key or S.RAW_KEY)
    place = [c for c in S.PLACE if c in raw.columns]
    wanted = carry if carry is not None else raw.columns
    carried = [c for c in wanted if c not in key and c != S.SEQ and c not in place]
    winner = F.max(F.struct(S.SEQ, *place, *carried)).alias("_winner")
    state = raw.groupBy(*key).agg(winner)
    kept = [*key, *carried, S.SEQ, *(place if keep_place else [])]
    return state.select([F.col(c) if c in key else F.col(f"_winner.{c}").alias(c) for c in raw.columns if c in kept])


def latest_per_key_by_create_time(raw: DataFrame) -> DataFrame:
    """Keyed state with create_time added to the key; distinct events sharing a second and a job survive."""
    return latest_per_key(raw, key=S.RAW_KEY + ["create_time"])
