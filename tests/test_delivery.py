"""What a refresh would write, and the report as database statements."""

import re

from pyspark.sql import functions as F

from adfunnel import schemas as S
from adfunnel.plans import runs
from adfunnel.sources.sql_script import mysql_literal, mysql_upsert_statements
from adfunnel.plans.refresh import refresh_report
from tests.compare import spark_rows


def test_preview_shows_rows_of_the_next_literal_refresh(spark, small_dir):
    shown = spark_rows(runs.run_preview(spark, small_dir), S.REPORT_COLUMNS)
    written = spark_rows(runs.refresh_report_replace(spark, small_dir), S.REPORT_COLUMNS)
    assert len(shown) == len(set(shown)) == 20
    assert set(shown) <= set(written)


def test_script_has_one_upsert_per_report_row(spark, small_dir):
    lines = [row.statement for row in runs.mysql_upsert_script(spark, small_dir).collect()]
    assert len(lines) == runs.hourly_report(spark, small_dir).count()
    assert all(re.fullmatch(r"START TRANSACTION; DELETE FROM events WHERE .*; INSERT INTO events .*; COMMIT;", line) for line in lines)


def test_script_matches_missing_companies_and_escapes_text(spark, small_dir):
    # A made-up job id with quotes, a backslash and a line end.
    rows = runs.hourly_report(spark, small_dir).limit(1).withColumns({"job_id": F.lit("a'b\\\n"), "company_id": F.lit(None).cast("string")})
    line = mysql_upsert_statements(rows).first().statement
    assert "job_id <=> 'a\\'b\\\\\\n'" in line and "company_id <=> NULL" in line and "\n" not in line


def test_infinite_numbers_have_no_literal(spark):
    found = spark.range(1).select(F.lit(float("inf")).alias("x"), F.lit(2.5).alias("y"))
    assert tuple(found.select(*[mysql_literal(F.col(f.name), f.dataType) for f in found.schema.fields]).first()) == ("NULL", "2.5")
