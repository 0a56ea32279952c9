"""Table declarations, the CSV dimension loader and filtered raw scans."""

import os
import tempfile

from pyspark.sql import functions as F

from adfunnel import schemas as S
from adfunnel.session import scratch_path
from adfunnel.sources.csv_jobs import load_jobs_csv, write_jobs_csv
from adfunnel.sources.files import path_exists
from adfunnel.sources.raw_store import RawTable
from adfunnel.sources.tables import ensure_tables, read_jobs, read_tracking, table_path


def test_declared_tables_read_empty_with_their_schema(spark):
    raw, report = scratch_path(spark, "decl-raw"), scratch_path(spark, "decl-report")
    ensure_tables(spark, raw, report, prefix="t_")
    assert spark.table("t_tracking_events").count() == 0
    assert sorted(f.name for f in spark.table("t_tracking_events").schema) == sorted(S.RAW_COLUMNS)
    assert sorted(f.name for f in spark.table("t_funnel_report").schema) == sorted(S.STORED_REPORT_COLUMNS)


def test_csv_binds_columns_by_header_name(spark):
    folder = tempfile.mkdtemp(prefix="adfunnel-csv-", dir="/tmp")
    # Made-up dimension rows: a trailing space, lower case, an empty company, a quoted comma.
    with open(os.path.join(folder, "jobs.csv"), "w") as out:
        out.write("company_id,campaign_id,job_id,group_id\n")
        out.write("COMP1,CAMP1,J1 ,G1\n")
        out.write(",CAMP2,j2,G2\n")
        out.write('"COMP,3",CAMP3,J3,\n')
        out.write("COMP1,CAMP1,J1 ,G1\n")
    key = lambda r: tuple("" if v is None else v for v in r)
    rows = sorted((tuple(r) for r in load_jobs_csv(spark, folder).collect()), key=key)
    assert rows == sorted([("G1", "J1 ", "CAMP1", "COMP1"), ("G2", "j2", "CAMP2", None),
                           (None, "J3", "CAMP3", "COMP,3"), ("G1", "J1 ", "CAMP1", "COMP1")], key=key)


def test_csv_round_trip_keeps_odd_rows(spark, odd_dir):
    jobs = read_jobs(spark, table_path(odd_dir, "job_table"))
    path = scratch_path(spark, "csv-trip")
    write_jobs_csv(jobs, path)
    assert path_exists(spark, path)
    key = lambda r: tuple("" if v is None else v for v in r)
    assert sorted(map(tuple, load_jobs_csv(spark, path).collect()), key=key) == sorted(map(tuple, jobs.collect()), key=key)


def test_filtered_scan_returns_exactly_the_matching_rows(spark, small_dir):
    raw = read_tracking(spark, table_path(small_dir, "tracking_events"))
    day = raw.where(F.col("event_date") == F.lit("2026-06-03").cast("date"))
    assert day.count() == raw.where(F.col("event_date").cast("string") == "2026-06-03").count() > 0


def test_raw_table_is_partitioned_by_event_date(spark, small_dir):
    path = scratch_path(spark, "layout")
    raw = read_tracking(spark, table_path(small_dir, "tracking_events"))
    RawTable(spark, path).append(raw)
    dates = {row[0].isoformat() for row in raw.select("event_date").distinct().collect()}
    assert {name for name in os.listdir(path.removeprefix("file:")) if "=" in name} == {f"event_date={day}" for day in dates}


def test_rejects_of_a_stream_that_never_ran_are_zero(spark):
    from adfunnel.streaming.ingest import read_rejects

    totals = {r.reason: r.messages for r in read_rejects(spark, scratch_path(spark, "no-rejects")).collect()}
    assert totals == {"bad_payload": 0, "bad_time": 0, "no_job": 0}


def test_declared_dimension_reads_empty(spark):
    ensure_tables(spark, scratch_path(spark, "d-raw"), scratch_path(spark, "d-report"),
                  jobs_path=scratch_path(spark, "d-jobs"), prefix="u_")
    assert spark.table("u_job_table").columns == S.JOB_COLUMNS and spark.table("u_job_table").count() == 0
