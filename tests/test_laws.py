"""Laws checked on generated raw rows (made up for the tests, odd values included)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adfunnel import schemas as S
from adfunnel.operators import funnel, keyed, parsing
from adfunnel.plans.refresh import refresh_report
from adfunnel.plans.report import hourly_report
from adfunnel.sources.messages import encode_events
from tests.compare import norm

TRACKS = ["click", "conversion", "qualified", "unqualified", "Click", " click", "view", "", None]
BIDS = ["1.5", "2", None, "", "n/a", "NaN", " 2.5 ", "-1.0", "3.0e0", "1,5", "2.349999"]
IDS = ["A", "B", "", None]
JOBS = ["J1", "J2", "J3", "j1", "J1 "]

row = st.tuples(
    st.integers(0, 47),            # minutes since the start, in steps of 30 minutes: two days
    st.sampled_from(JOBS), st.sampled_from(TRACKS), st.sampled_from(BIDS),
    st.sampled_from(IDS), st.sampled_from(IDS), st.sampled_from(IDS),
    st.sampled_from(["u1", "u2", None, "ü"]),
)
SLOW = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def raw_frame(spark, rows):
    base = dt.datetime(2026, 6, 1, 22, 0, 0)
    out = []
    for seq, (step, job, track, bid, pub, camp, grp, uid) in enumerate(rows, start=1):
        ts = base + dt.timedelta(minutes=30 * step)
        values = {c: None for c in S.RAW_COLUMNS}
        values.update({"event_date": ts.date(), "ts": ts, "job_id": job, "custom_track": track, "bid": bid,
                       "publisher_id": pub, "campaign_id": camp, "group_id": grp, "uid": uid,
                       "create_time": f"ct{seq % 3}", S.SEQ: seq})
        out.append(tuple(values[c] for c in S.RAW_COLUMNS))
    return spark.createDataFrame(out, S.RAW_SCHEMA)


def jobs_frame(spark):
    return spark.createDataFrame([("G", "J1", "C", "X"), ("G", "J1", "C", "Y"), ("G", "J2", "C", None),
                                  ("G", "J1", "C", "X")], S.JOB_SCHEMA)


def bag(df, drop=("id", S.SEQ)):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


@SLOW
@given(st.lists(row, min_size=1, max_size=40))
def test_one_pass_funnel_equals_merged_stages(spark, rows):
    frame = funnel.funnel_rows(raw_frame(spark, rows))
    merged = funnel.merge_funnel_metrics(funnel.hourly_clicks(frame), funnel.hourly_conversions(frame),
                                         funnel.hourly_qualified(frame), funnel.hourly_unqualified(frame))
    assert bag(funnel.hourly_funnel(frame)) == bag(merged.select(*funnel.hourly_funnel(frame).columns))


@SLOW
@given(st.lists(row, min_size=1, max_size=40))
def test_publish_then_parse_round_trips(spark, rows):
    current = keyed.latest_per_key(raw_frame(spark, rows))
    encoded = encode_events(current, [S.SEQ]).select(
        F.lit(0).alias("partition"), F.col(S.SEQ).alias("offset"), F.current_timestamp().alias("timestamp"),
        F.encode("value", "UTF-8").alias("value"))
    back = parsing.valid_tracking(encoded, []).select(*S.TRACKING_COLUMNS)
    assert bag(back) == bag(current.select(*S.TRACKING_COLUMNS))


@SLOW
@given(st.lists(row, min_size=1, max_size=40))
def test_report_keys_are_unique(spark, rows):
    report = hourly_report(raw_frame(spark, rows), jobs_frame(spark), "2026-06-05 00:00:00")
    assert report.groupBy(*S.REPORT_KEY).count().where("count > 1").count() == 0
