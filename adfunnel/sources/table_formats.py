"""Upserts for catalog tables whose format supports row-level MERGE (for example Delta Lake or Iceberg).

With such a format the raw and report upserts need no partition rewrite: Spark's
`DataFrame.mergeInto` rewrites only the files that hold matched keys and commits
atomically, so readers see a snapshot and concurrent writers are safe.  The Parquet
tables of `raw_store` and `report_store` do the same work with partition overwrites.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel import schemas as S
from adfunnel.operators.keyed import latest_per_key


def _null_safe(source: str, target: str, columns: list[str]):
    return reduce(lambda a, b: a & b, [F.col(f"{source}.{c}").eqNullSafe(F.col(f"{target}.{c}")) for c in columns])


def merge_report_into(new_rows: DataFrame, table: str) -> None:
    """Upsert report rows into a MERGE-capable table by the null-safe report key (measures and load time replaced).

    Ids of inserted rows are left to the table (an identity column) in this path.
    """
    source = new_rows.select(*S.REPORT_COLUMNS).alias("s")
    updates = {c: F.col(f"s.{c}") for c in S.REPORT_MEASURES + ["updated_at"]}
    (source.mergeInto(table, _null_safe("s", table, S.REPORT_KEY))
        .whenMatched().update(updates)
        .whenNotMatched().insert({c: F.col(f"s.{c}") for c in S.REPORT_COLUMNS})
        .merge())


def merge_tracking_into(batch: DataFrame, table: str) -> None:
    """Upsert stamped raw rows (30 columns) into a MERGE-capable raw table: the larger _ingest_seq wins per key.

    The batch is reduced to its latest row per key first; MERGE needs one source row per target row.
    """
    source = latest_per_key(batch.select(*S.RAW_COLUMNS)).alias("s")
    key = reduce(lambda a, b: a & b, [F.col(f"s.{c}") == F.col(f"{table}.{c}") for c in S.RAW_KEY])
    newer = F.col(f"s.{S.SEQ}") > F.col(f"{table}.{S.SEQ}")
    (source.mergeInto(table, key)
        .whenMatched(newer).updateAll()
        .whenNotMatched().insertAll()
        .merge())
