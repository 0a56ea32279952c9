"""Round trips, idempotence, batching independence, sketch accuracy and plan shape."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from adfunnel import schemas as S
from adfunnel.operators import keyed, parsing
from adfunnel.plans import runs
from adfunnel.sources.tables import table_path
from tests.compare import norm

MEASURES = ["bid_set", "spend_hour", "clicks", "conversion", "qualified_application", "disqualified_application"]


def bag(df, drop=("id", S.SEQ)):
    cols = [c for c in df.columns if c not in drop]
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_publish_then_parse_gives_the_rows_back(spark, request, which):
    folder = request.getfixturevalue(which)
    published = runs.publish_events(spark, folder)
    records = published.select(F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                               F.current_timestamp().alias("timestamp"), F.encode("value", "UTF-8").alias("value"),
                               "event_date", "ts", "job_id")
    decoded = parsing.decode_payload(records.withColumnsRenamed({"event_date": "_d", "ts": "_t", "job_id": "_j"}),
                                     ["_d", "_t", "_j"])
    back = parsing.with_event_time(decoded)
    mismatch = back.where(~F.col("ts").eqNullSafe(F.col("_t")) | ~F.col("job_id").eqNullSafe(F.col("_j"))
                          | ((F.col("_d") == F.to_date("_t")) & ~F.col("event_date").eqNullSafe(F.col("_d"))))
    assert mismatch.count() == 0
    current = keyed.latest_per_key(runs.read_tracking(spark, folder)).select(*S.STORED_FIELDS, "ts")
    assert bag(back.select(*S.STORED_FIELDS, "ts")) == bag(current)


def test_repeated_batch_changes_nothing(spark, small_dir):
    from adfunnel.plans.runs import seeded_raw

    tables = runs._tables(spark, small_dir)
    raw = seeded_raw(spark, tables.tracking_events())
    batch = parsing.valid_tracking(tables.tracking_messages(), S.ARRIVAL_ORDER)
    raw.merge(batch)
    once = bag(raw.read())
    seqs = raw.read().agg(F.min(S.SEQ), F.count(S.SEQ), F.count("*")).first()
    raw.merge(batch)
    assert bag(raw.read()) == once
    assert seqs[1] == seqs[2]


def test_upsert_twice_equals_once(spark, small_dir):
    from adfunnel.plans.report import hourly_report
    from adfunnel.plans.runs import seeded_report

    tables = runs._tables(spark, small_dir)
    table = seeded_report(spark, tables.funnel_report())
    new = hourly_report(tables.tracking_events(), tables.job_table(), "2026-06-20 00:00:00")
    table.upsert(new)
    once = bag(table.read(), drop=())
    table.upsert(new)
    assert bag(table.read(), drop=()) == once
    ids = table.read().agg(F.count("id"), F.countDistinct("id")).first()
    assert ids[0] == ids[1]


def test_refresh_does_not_depend_on_batching(spark, small_dir):
    results = [bag(runs.refresh_in_batches(spark, small_dir, k=k)) for k in (1, 3)]
    assert results[0] == results[1]
    assert results[0] == bag(runs.refresh_report(spark, small_dir, saved_seq=-1))


def test_refresh_repeated_gives_same_rows(spark, small_dir):
    assert bag(runs.refresh_report(spark, small_dir)) == bag(runs.refresh_report(spark, small_dir))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_rebuilt_report_keys_are_unique(spark, request, which):
    df = runs.rebuild_report(spark, request.getfixturevalue(which))
    key = S.REPORT_KEY
    assert df.groupBy(*key).count().where("count > 1").count() == 0


def _duck(folder, sql):
    con = duckdb.connect()
    for name in ("tracking_events",):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{table_path(folder, name)}'")
    return con.execute(sql).fetchall()


CURRENT_COUNTED = """WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_date, ts, job_id ORDER BY _ingest_seq DESC) rn
                 FROM tracking_events) WHERE rn = 1 AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified'))
"""


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_users_within_tolerance(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = {(j, d.isoformat()): (e, u) for j, d, e, u in _duck(
        folder, CURRENT_COUNTED + "SELECT job_id, CAST(ts AS DATE), count(*), count(DISTINCT uid) FROM c GROUP BY 1, 2")}
    got = {(r.job_id, r.dates.isoformat()): (r.events, r.users) for r in runs.approx_daily_users(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for k, (events, users) in got.items():
        assert events == exact[k][0]
        assert abs(users - exact[k][1]) <= max(1, 0.05 * exact[k][1])


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_bid_quantiles_are_group_values_of_the_right_rank(spark, request, which):
    folder = request.getfixturevalue(which)
    bids = {}
    for p, d, b in _duck(folder, CURRENT_COUNTED + """SELECT coalesce(publisher_id, '0'), CAST(ts AS DATE),
            TRY_CAST(trim(coalesce(bid, '0')) AS DOUBLE) FROM c WHERE custom_track = 'click'
            AND regexp_full_match(coalesce(bid, '0'), ' *[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)? *')"""):
        bids.setdefault((p, d.isoformat()), []).append(b)
    got = runs.bid_quantiles_daily(spark, folder).collect()
    assert {(r.publisher_id, r.dates.isoformat()) for r in got} == set(bids)
    for r in got:
        values = sorted(bids[(r.publisher_id, r.dates.isoformat())])
        n = len(values)
        assert r.bids == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n)


def test_flagship_plan_scans_once_and_broadcasts(spark, small_dir):
    plan = runs.hourly_report(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("tracking_events.parquet") == 1
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_slice_filter_reaches_the_scan(spark, small_dir):
    plan = runs.slice_after(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(ts" in plan


def test_broadcast_needs_both_limits(spark):
    from adfunnel.operators.joins import fits_broadcast

    small = spark.createDataFrame([("J1", "C1"), ("J2", None)], "job_id string, company_id string")
    assert fits_broadcast(small, row_limit=2, byte_limit=6)
    assert not fits_broadcast(small, row_limit=1)
    assert not fits_broadcast(small, row_limit=2, byte_limit=5)


def test_stage_merge_is_one_aggregate_not_joins(spark, small_dir):
    plan = runs.merge_funnel_metrics(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


def test_recompute_reads_only_touched_hours(spark, small_dir):
    import datetime as dt

    from adfunnel.plans.refresh import rows_of_hours

    hours = [(dt.date(2026, 6, 3), 5), (dt.date(2026, 6, 4), 7)]
    rows = rows_of_hours(runs.read_tracking(spark, small_dir), hours)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(ts" in plan and "LessThan(ts" in plan
    assert "LeftSemi" in plan
    got = {(r.ts.date(), r.ts.hour) for r in rows.select("ts").collect()}
    assert got <= set(hours) and got
