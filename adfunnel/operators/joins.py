"""Joins against small tables (the job dimension, hour lists) with a checked broadcast.

The dimension grows with the number of jobs, not with events, but nothing bounds it
outright.  `small_side_join` measures the small side first, rows and bytes in one
aggregate, and broadcasts it only within both limits; beyond them the join is a
shuffle join, where adaptive execution can still switch to a broadcast once the
shuffled size is known, and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest small side, in rows and in bytes of its values, that is broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024


def value_bytes(df: DataFrame):
    """Column: bytes of a row's values (string and binary lengths, 8 bytes for other fields)."""
    sizes = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            sizes.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)))
        else:
            sizes.append(F.lit(8))
    total = sizes[0]
    for size in sizes[1:]:
        total = total + size
    return total


def fits_broadcast(small: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT, byte_limit: int = BROADCAST_BYTE_LIMIT) -> bool:
    """True when `small` has at most `row_limit` rows and `byte_limit` bytes of values."""
    rows, size = small.agg(F.count(F.lit(1)), F.sum(value_bytes(small))).first()
    return rows <= row_limit and (size or 0) <= byte_limit


def small_side_join(big: DataFrame, small: DataFrame, on, how: str, row_limit: int | None = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join `big` with `small`, broadcasting `small` only when it is measured within the limits."""
    if row_limit is not None and fits_broadcast(small, row_limit):
        small = F.broadcast(small)
    return big.join(small, on, how)
