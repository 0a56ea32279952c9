"""The report as a script of MySQL statements, for databases that Spark can't reach."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel import schemas as S


def mysql_literal(value: Column, kind: T.DataType) -> Column:
    """A value as a MySQL literal on one line; a missing one is NULL."""
    if isinstance(kind, (T.LongType, T.IntegerType)):
        text = value.cast("string")
    elif isinstance(kind, T.DoubleType):
        # MySQL has no infinite numbers.
        text = F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value.cast("string"))
    elif isinstance(kind, T.TimestampType):
        text = F.concat(F.lit("'"), F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("'"))
    else:
        text = value.cast("string")
        for plain, escaped in (("\\", "\\\\"), ("'", "\\'"), ("\n", "\\n"), ("\r", "\\r"), ("\0", "\\0")):
            text = F.replace(text, F.lit(plain), F.lit(escaped))
        text = F.concat(F.lit("'"), text, F.lit("'"))
    return F.coalesce(text, F.lit("NULL"))


def mysql_upsert_statements(report: DataFrame, target: str = "events") -> DataFrame:
    """Column `statement`: one line per report row that upserts it into `target`.

    `ON DUPLICATE KEY UPDATE` never matches a missing company, so each line deletes the row's key with the
    null-safe `<=>` and inserts the row, in one transaction.  Running the script again changes nothing else.
    """
    values = {f.name: mysql_literal(F.col(f.name), f.dataType) for f in report.schema.fields}
    key = F.concat_ws(" AND ", *[F.concat(F.lit(f"{c} <=> "), values[c]) for c in S.REPORT_KEY])
    row = F.concat_ws(", ", *[values[c] for c in S.REPORT_COLUMNS])
    insert = f"INSERT INTO {target} ({', '.join(S.REPORT_COLUMNS)}) VALUES ("
    return report.select(
        F.concat(F.lit(f"START TRANSACTION; DELETE FROM {target} WHERE "), key, F.lit("; " + insert), row, F.lit("); COMMIT;")).alias("statement")
    )
