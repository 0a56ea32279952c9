"""Laws of bills, report history, forecasts, related jobs and budget alerts, on generated rows and small tables."""

import datetime as dt
import json

from pyspark.sql import functions as F

from adfunnel import schemas as S
from adfunnel.functions.bids import bid_value
from adfunnel.operators import billing, funnel, history, related
from adfunnel.operators.forecast import spend_forecast
from adfunnel.plans import runs
from adfunnel.session import scratch_path
from adfunnel.sources.tables import TableFolder
from adfunnel.streaming import budget as SB
from adfunnel.streaming.ingest import read_event_stream
from tests.compare import norm, spark_rows

DAY = dt.datetime(2026, 6, 1, 8)


def raw_rows(spark, rows):
    """Raw events made up for the test: (ts, job_id, uid, custom_track, bid, seq)."""
    named = spark.createDataFrame(rows, f"ts timestamp, job_id string, uid string, custom_track string, bid string, {S.SEQ} long")
    filled = {f.name: F.lit(None).cast(f.dataType) for f in S.RAW_SCHEMA if f.name not in named.columns}
    return named.withColumns(filled | {"event_date": F.to_date("ts")}).select(*S.RAW_COLUMNS)


def test_repeated_clicks_are_charged_once_a_gap(spark):
    hours = [0, 10, 24, 30, 47, 48, 100]
    rows = [(DAY + dt.timedelta(hours=h), "J1", "u", "click", "2.0", i) for i, h in enumerate(hours)]
    rows += [(DAY + dt.timedelta(minutes=m), "J1", None, "click", "n/a", 50 + m) for m in (1, 2)]
    jobs = spark.createDataFrame([("g", "J1", "c", company) for company in ("A", "B", "A", None)], "group_id string, job_id string, campaign_id string, company_id string")
    got = {tuple(row) for row in billing.company_bills(raw_rows(spark, rows), jobs).collect()}
    # Charged: hours 0, 24, 48 and 100, and both clicks without a visitor, which cost nothing.
    assert got == {(dt.date(2026, 6, 1), company, "J1", 9, 6, 4.0) for company in ("A", "B")}


def test_bills_add_up_to_the_cost_of_charged_clicks(spark, odd_dir):
    raw = TableFolder(spark, odd_dir).tracking_events()
    clicks = runs.latest_per_key(spark, odd_dir).where("custom_track = 'click'")
    all_clicks = clicks.agg(F.sum(F.coalesce(bid_value(F.col("bid")), F.lit(0.0)))).first()[0]
    no_gap = billing.company_bills(raw, TableFolder(spark, odd_dir).job_table(), gap_hours=0)
    assert norm(no_gap.agg(F.sum("amount")).first()[0]) == norm(all_clicks)


def test_history_ends_with_the_present_funnel_and_holds_each_earlier_one(spark, odd_dir):
    t = TableFolder(spark, odd_dir)
    known = t.tracking_events().join(t.tracking_arrivals(), S.SEQ)
    past = history.report_history(t.tracking_events(), t.tracking_arrivals()).persist()
    middle = known.agg(F.expr("timestamp_micros(CAST(percentile_disc(0.5) WITHIN GROUP (ORDER BY unix_micros(stored_at)) AS BIGINT))")).first()[0]
    columns = [*S.GRAIN, *S.FUNNEL_MEASURES]
    for rows, held in (
        (known, past.where("valid_to IS NULL")),
        (known.where(F.col("stored_at") <= middle), past.where((F.col("valid_from") <= middle) & (F.col("valid_to").isNull() | (F.col("valid_to") > middle)))),
    ):
        want = funnel.hourly_funnel(funnel.funnel_rows(rows.select(*S.RAW_COLUMNS)))
        assert sorted(map(str, spark_rows(held, columns))) == sorted(map(str, spark_rows(want, columns)))


def test_forecast_beats_repeating_the_last_day(spark, odd_dir):
    raw = TableFolder(spark, odd_dir).tracking_events()
    cutoff = dt.datetime(2026, 6, 13)
    found = spend_forecast(raw, cutoff).collect()
    clicks = funnel.funnel_rows(raw).where("custom_track = 'click'").groupBy("campaign_id", F.date_trunc("hour", "ts")).count().collect()
    came = {(row[0], row[1]): row[2] for row in clicks}
    campaigns = {campaign for campaign, at in came if at < cutoff}
    assert len(found) == 48 * len(campaigns)
    error = repeated = 0.0
    for row in found:
        at = dt.datetime.combine(row.dates, dt.time(row.hours))
        last_day = at - dt.timedelta(days=(at - cutoff).days + 1)
        real = came.get((row.campaign_id, at), 0)
        assert row.clicks >= 0
        error += (row.clicks - real) ** 2
        repeated += (came.get((row.campaign_id, last_day), 0) - real) ** 2
    assert error <= 0.8 * repeated
    # Later events play no part.
    again = spend_forecast(raw.where(F.col("ts") < cutoff), cutoff).collect()
    assert sorted(map(norm, found), key=str) == sorted(map(norm, again), key=str)


def test_forecast_without_events_is_empty(spark):
    assert spend_forecast(raw_rows(spark, []), "2026-06-13 00:00:00").count() == 0


def test_visitors_of_many_jobs_count_like_others(spark, odd_dir, monkeypatch):
    whole = spark_rows(runs.related_jobs(spark, odd_dir), ["job_id", "rank", "related_job_id", "shared", "similarity"])
    monkeypatch.setattr(related, "JOBS_PER_PART", 3)
    dealt = spark_rows(runs.related_jobs(spark, odd_dir), ["job_id", "rank", "related_job_id", "shared", "similarity"])
    assert whole and sorted(whole) == sorted(dealt)


def message(partition, offset, minute, second, bid, track="click", campaign="C"):
    """A stream record made up for the test; `second` tells events of the same job apart."""
    value = {"ts": f"2026-06-01 08:00:{second:02}", "job_id": "J1", "campaign_id": campaign, "custom_track": track, "bid": bid}
    return partition, offset, DAY + dt.timedelta(minutes=minute), json.dumps(value).encode()


def test_alerts_keep_spend_and_position_over_a_restart(spark):
    served = [
        [message(0, 1, 0, 1, "30"), message(0, 2, 1, 1, "30"), message(0, 3, 2, 2, "15.5")],
        [message(0, 4, 3, 1, "30", track="view"), message(0, 5, 4, 3, "34.4"), message(0, 6, 5, 4, "0.1"), message(0, 7, 6, 5, "9")],
        [message(0, 8, 7, 3, "0", track="view"), message(0, 9, 8, 9, "50", campaign=None)],
    ]
    source, checkpoint = scratch_path(spark, "messages"), scratch_path(spark, "alerts-checkpoint")
    raw, alerts = runs.raw_table(spark, "raw"), SB.alert_table(spark, scratch_path(spark, "alerts"))
    seen = []
    for part in served:
        spark.createDataFrame(part, S.MESSAGE_SCHEMA).write.mode("append").parquet(source)
        SB.budget_alerts(read_event_stream(spark, "parquet", source), raw, alerts, checkpoint, budget=50)
        seen.append({(row.campaign_id, row.offset, row.spend) for row in alerts.read().collect()})
    # The retry counts once, the replaced click no longer; 15.5 + 34.4 + 0.1 is exactly the budget.
    assert seen == [set(), {("C", 6, 50.0)}, {("C", 6, 50.0), ("0", 9, 50.0)}]
