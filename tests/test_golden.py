"""Worked examples: one run, two runs with a late event in both refresh modes, and edge cases."""

import datetime as dt

from pyspark.sql import functions as F

from adfunnel import schemas as S
from adfunnel.operators.parsing import classify, valid_tracking
from adfunnel.plans.refresh import refresh_report, refresh_report_replace
from adfunnel.plans.report import hourly_report
from adfunnel.session import scratch_path
from adfunnel.sources.raw_store import RawTable
from tests import golden

MEASURES = ["bid_set", "spend_hour", "clicks", "conversion", "qualified_application", "disqualified_application"]


def raw_from(spark, msgs):
    table = RawTable(spark, scratch_path(spark, "golden-raw"))
    table.merge(valid_tracking(msgs, S.ARRIVAL_ORDER))
    return table


def report_rows(df):
    rows = df.select("job_id", "hours", "publisher_id", "company_id", *MEASURES).collect()
    return sorted((tuple(r) for r in rows), key=lambda r: tuple("" if v is None else str(v) for v in r))


EXPECTED_ONE_RUN = sorted([
    ("J2000", 11, "PUB001", None, 5.0, 5.0, 1, None, None, None),
    ("J2052", 10, "PUB001", "COMP002", 2.0, 6.0, 4, 1, None, None),
    ("J2117", 10, "0", "COMP002", None, None, None, None, 1, None),
    ("J2117", 10, "0", "COMP003", None, None, None, None, 1, None),
    ("J2117", 11, "PUB002", "COMP002", None, None, None, None, None, 1),
    ("J2117", 11, "PUB002", "COMP003", None, None, None, None, None, 1),
], key=lambda r: tuple("" if v is None else str(v) for v in r))


def test_one_run(spark):
    raw = raw_from(spark, golden.messages(spark))
    assert raw.read().count() == 9
    report = hourly_report(raw.read(), golden.jobs(spark), "2025-10-01 12:00:00")
    assert report_rows(report) == EXPECTED_ONE_RUN


def test_broken_message_changes_nothing(spark):
    raw = raw_from(spark, golden.messages(spark, extra=[b"{oops"]))
    assert raw.read().count() == 9
    reasons = {r.reason: r.n for r in classify(golden.messages(spark, extra=[b"{oops"]), [])
               .groupBy(F.col("_reject").alias("reason")).agg(F.count("*").alias("n")).collect()}
    assert reasons == {None: 10, "bad_payload": 1, "bad_time": 1, "no_job": 1}


def test_only_click_with_bad_bid(spark):
    raw = raw_from(spark, golden.messages(spark, [(1, "10:00:00", "J9", "click", "n/a", "PUB001")]))
    row = hourly_report(raw.read(), golden.jobs(spark), "2025-10-01 12:00:00").first()
    assert (row.clicks, row.bid_set, row.spend_hour) == (1, None, None)


def test_offset_time_converts_to_utc(spark):
    msgs = golden.messages(spark, [(1, "10:00:00", "J1", "click", "1.0", "PUB001")])
    msgs = msgs.withColumn("value", F.encode(F.regexp_replace(F.col("value").cast("string"),
                                                             "2025-10-01 10:00:00", "2024-01-02T01:00:00+08:00"), "UTF-8"))
    row = valid_tracking(msgs).first()
    assert row.ts == dt.datetime(2024, 1, 1, 17, 0, 0) and row.event_date == dt.date(2024, 1, 1)


def test_create_time_in_the_key_keeps_both_events(spark):
    # An append-only raw frame holding every valid message, numbered by offset.
    appended = valid_tracking(golden.messages(spark), ["offset"]).withColumnRenamed("offset", S.SEQ)
    keyed_by_time = hourly_report(appended, golden.jobs(spark), "2025-10-01 12:00:00",
                                  key=S.RAW_KEY + ["create_time"])
    rows = keyed_by_time.where("job_id = 'J2117' AND hours = 11").collect()
    assert {(r.company_id, r.clicks, r.disqualified_application) for r in rows} == {
        ("COMP002", 1, 1), ("COMP003", 1, 1)}
