"""The raw table and the message stream: folders and files, batch cuts, broken batches, pruning, payload rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adfunnel import schemas as S
from adfunnel.operators.funnel import funnel_rows, hourly_funnel
from adfunnel.operators.parsing import decode_payload, valid_tracking
from adfunnel.plans import runs
from adfunnel.plans.refresh import refresh_from_table
from adfunnel.plans.report import hourly_report
from adfunnel.session import scratch_path
from adfunnel.sources import partitioned
from adfunnel.sources.raw_store import RawTable
from adfunnel.sources.tables import ensure_tables
from adfunnel.streaming.ingest import IngestBatch


def messages(spark, rows):
    """Made-up stream records: (partition, offset, second of arrival, payload)."""
    start = dt.datetime(2026, 6, 1, 12)
    return spark.createDataFrame([(p, o, start + dt.timedelta(seconds=s), text.encode()) for p, o, s, text in rows], S.MESSAGE_SCHEMA)


def event(second, bid, job="J1"):
    return f'{{"ts":"2026-06-01 10:00:{second:02d}","job_id":"{job}","custom_track":"click","bid":{bid}}}'


def bag(df):
    return sorted(map(str, df.collect()))


def test_streams_read_files_and_folders(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/tracking_messages.parquet").repartition(3).write.parquet(f"{tmp_path}/tracking_messages.parquet")
    for job in (runs.read_event_stream, runs.stream_ingest):
        found = bag(job(spark, str(tmp_path)))
        assert found and found == bag(job(spark, small_dir))


@pytest.mark.parametrize("first, second", [((0, 8191), (0, 8192)), ((3, 9), (1027, 1)), ((1023, 5), (1024, 5))])
def test_place_in_the_stream_decides_within_a_millisecond(spark, first, second):
    raw = RawTable(spark, scratch_path(spark, "same-time"))
    IngestBatch(raw)(messages(spark, [(*second, 1, event(1, 2)), (*first, 1, event(1, 1))]), 0)
    IngestBatch(raw)(messages(spark, [(*first, 1, event(1, 1))]), 1)
    assert [row.bid for row in raw.read().collect()] == ["2"]
    raw.compact()
    IngestBatch(raw)(messages(spark, [(*first, 1, event(1, 1))]), 2)
    assert [row.bid for row in raw.read().collect()] == ["2"]


def test_rows_under_another_date_are_found(spark, small_dir):
    rows = runs.read_tracking(spark, small_dir)
    stray = rows.where("event_date <> date(ts)")
    assert not stray.isEmpty()
    raw = runs.seeded_raw(spark, rows)
    hours = [(row.ts.date(), row.ts.hour) for row in stray.select("ts").limit(3).collect()]
    in_hours = [F.date_trunc("hour", "ts") == F.lit(dt.datetime(day.year, day.month, day.day, hour)) for day, hour in hours]
    wanted = in_hours[0] | in_hours[1] | in_hours[2] if len(in_hours) == 3 else in_hours[0]
    assert bag(raw.read_hours(hours).where(wanted).select("ts", "job_id", S.SEQ)) == bag(rows.where(wanted).select("ts", "job_id", S.SEQ))


def test_a_broken_batch_leaves_stored_rows(spark):
    raw = RawTable(spark, scratch_path(spark, "broken"))
    raw.merge(valid_tracking(messages(spark, [(0, 1, 1, event(1, 1))]), S.ARRIVAL_ORDER))
    before = bag(raw.read())
    bad = valid_tracking(messages(spark, [(0, 2, 2, event(1, 2))]), S.ARRIVAL_ORDER).withColumn("bn", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        raw.merge(bad)
    assert bag(raw.read()) == before


def test_appended_rows_are_computed_once(spark):
    raw, seen = RawTable(spark, scratch_path(spark, "once")), spark.sparkContext.accumulator(0)

    @F.udf("binary")
    def noted(value):
        seen.add(1)
        return value

    rows = messages(spark, [(0, 1, 1, event(1, 1)), (0, 2, 2, event(2, 1)), (0, 3, 3, event(3, 1, "J2"))])
    valid = valid_tracking(rows.withColumn("value", noted.asNondeterministic()("value")), S.ARRIVAL_ORDER)
    assert raw.merge(valid) == [(dt.date(2026, 6, 1), 10)]
    assert seen.value == 3 and raw.read().count() == 3
    assert raw.merge(valid.where("false")) == []


def test_refresh_reads_only_touched_partitions(spark):
    raw = RawTable(spark, scratch_path(spark, "pruned"))
    raw.merge(valid_tracking(messages(spark, [(0, 1, 1, event(1, 1))]), S.ARRIVAL_ORDER))
    rows = raw.read_hours([(dt.date(2026, 6, 1), 10), (dt.date(2025, 6, 1), 3)])
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "event_date" in plan and "2026-06-01" in plan and rows.count() == 1


@pytest.mark.parametrize("tail", [" junk", '{"a":1}', "]", ',"z":"1"', "}"])
def test_text_after_the_object_is_refused(spark, tail):
    found = decode_payload(messages(spark, [(0, 1, 1, event(1, 1) + tail)])).first()
    assert not found._is_object and found.job_id is None


def test_payload_values_keep_their_text(spark):
    rows = ["{'job_id':'J1'}", event(1, "2.50"), event(1, "1e3"), event(1, "-0.10"), event(1, '"a, \\"b\\": 5,"'), event(1, "null"), "{}", "[]", "null", ""]
    found = decode_payload(messages(spark, [(0, i, i, text) for i, text in enumerate(rows)])).orderBy("offset").collect()
    assert [row._is_object for row in found] == [False, True, True, True, True, True, True, False, False, False]
    assert [row.bid for row in found[1:6]] == ["2.50", "1e3", "-0.10", 'a, "b": 5,', None]


@pytest.mark.parametrize("value", ['{"a":2.50}', "[1, 2.50]", '{ "b" : [ {"c":"x\\"}]"}, [] ] }', '["\\u00e9 \\\\", -0.10, true , null]', "{}", "[[[]]]"])
def test_nested_values_keep_their_text(spark, value):
    text = f'{{"x":{{"bid":"9"}},"bid":{value},"job_id":"J1","bn":3.0,"cd":"{{}}","ts":"2026-06-01 10:00:00"}}'
    found = decode_payload(messages(spark, [(0, 1, 1, text)])).first()
    assert (found._is_object, found.bid, found.job_id, found.bn, found.cd) == (True, value, "J1", "3.0", "{}")


def test_large_small_and_negative_bids_count(spark):
    def spend(*bids):
        rows = messages(spark, [(0, i, i, event(i, f'"{bid}"')) for i, bid in enumerate(bids)])
        raw = valid_tracking(rows, S.ARRIVAL_ORDER).withColumn(S.SEQ, F.col("offset"))
        return hourly_funnel(funnel_rows(raw)).first()

    assert spend("1e30").spend_hour == 1e30
    assert spend("6e25", "6e25").bid_set == pytest.approx(6e25)
    assert spend("1e-14").spend_hour == 1e-14
    assert spend("-1.5", "n/a").spend_hour == -1.5


def test_declared_tables_show_rows_written_later(spark):
    raw, report = RawTable(spark, scratch_path(spark, "declared")), scratch_path(spark, "declared-report")
    ensure_tables(spark, raw.path, report, prefix="later_")
    assert spark.table("later_tracking_events").count() == 0
    raw.merge(valid_tracking(messages(spark, [(0, 1, 1, event(1, 1))]), S.ARRIVAL_ORDER))
    ensure_tables(spark, raw.path, report, prefix="later_")
    assert spark.table("later_tracking_events").count() == 1


def test_published_messages_are_written(spark, small_dir):
    found = runs.publish_events(spark, small_dir)
    assert found.inputFiles() and found.columns == ["event_date", "ts", "job_id", "value"]


def test_appended_rows_are_not_moved(spark, small_dir):
    """Each task adds its own file, so an ingest costs no shuffle of whole rows."""
    rows = spark.read.parquet(f"{small_dir}/tracking_events.parquet").limit(60).withColumn("event_date", F.lit(dt.date(2026, 6, 1)))
    table = RawTable(spark, scratch_path(spark, "appended"))
    table.append(spark.createDataFrame(rows.collect(), rows.schema).repartition(3))
    assert len(table.versions().inputFiles()) == 3 and table.versions().count() == 60


def test_replayed_messages_are_stored_small(spark, small_dir, monkeypatch):
    paths = {}
    monkeypatch.setattr(runs, "scratch_path", lambda session, name: paths.setdefault(name, scratch_path(session, name)))
    assert runs.replay_tracking(spark, small_dir).count() > 0
    assert all(name.endswith(".zstd.parquet") for name in spark.read.parquet(paths["replay-records"]).inputFiles())


def test_replacements_are_staged_small(spark, small_dir, monkeypatch):
    paths = {}
    monkeypatch.setattr(partitioned, "scratch_path", lambda session, name: paths.setdefault(name, scratch_path(session, name)))
    assert runs.compact_raw(spark, small_dir).count() == runs.latest_per_key(spark, small_dir).count()
    assert all(name.endswith(".zstd.parquet") for name in spark.read.parquet(paths["replacement"]).inputFiles())
