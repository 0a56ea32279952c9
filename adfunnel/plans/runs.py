"""Jobs over a folder of tables, each a function of (spark, folder) returning a DataFrame.

The folder holds tracking_messages, tracking_events, job_table and funnel_report as
Parquet.  Read-only jobs return a lazy DataFrame.  Jobs that write (merges, upserts,
refreshes, streams) work on tables they create under the session's shared checkpoint
folder, seeded from the folder's tables, and return the resulting table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel import schemas as S
from adfunnel.operators import (
    audits, billing, cursor, enrich, forecast, freshness, funnel, history, keyed, loss, parsing, related, sketches, visitors,
)
from adfunnel.plans import refresh as R
from adfunnel.plans import report as P
from adfunnel.session import configure, scratch_path
from adfunnel.sources.messages import as_records, encode_events, write_messages
from adfunnel.sources.partitioned import PartitionedTable
from adfunnel.sources.raw_store import RawTable
from adfunnel.plans.pipeline import run_pipeline
from adfunnel.sources.report_store import ReportTable, SeqState
from adfunnel.sources.sql_script import mysql_upsert_statements
from adfunnel.sources.tables import TableFolder
from adfunnel.streaming import budget as SB
from adfunnel.streaming import funnel as SF
from adfunnel.streaming import ingest as SI

# Load time stamped on report rows by these jobs.
DEFAULT_LOADED_AT = "2026-06-20 00:00:00"
# Cursor of `slice_after` when none is given.
DEFAULT_SLICE_CURSOR = "2026-06-10 12:00:00"
# First hour that `spend_forecast` foretells when none is given.
DEFAULT_CUTOFF = "2026-06-13 00:00:00"
# A pattern, because a stream source takes a single file only through one.
MESSAGES = "tracking_messages[.]parquet"


def _tables(spark: SparkSession, folder: str) -> TableFolder:
    configure(spark)
    return TableFolder(spark, folder)


# --- keyed raw state and funnel steps -------------------------------------------------

def read_tracking(spark, folder):
    return _tables(spark, folder).tracking_events()


def latest_per_key(spark, folder):
    return keyed.latest_per_key(_tables(spark, folder).tracking_events())


def latest_per_key_by_create_time(spark, folder):
    return keyed.latest_per_key_by_create_time(_tables(spark, folder).tracking_events())


def select_funnel_input(spark, folder):
    return funnel.select_funnel_input(keyed.latest_per_key(_tables(spark, folder).tracking_events(), carry=funnel.FUNNEL_INPUT_COLUMNS))


def filter_event_type(spark, folder):
    return funnel.filter_event_type(select_funnel_input(spark, folder))


def fill_defaults(spark, folder):
    return funnel.fill_defaults(filter_event_type(spark, folder))


def bucket_by_hour(spark, folder):
    return funnel.bucket_by_hour(fill_defaults(spark, folder))


def _rows(spark, folder):
    return funnel.funnel_rows(_tables(spark, folder).tracking_events())


def hourly_clicks(spark, folder):
    return funnel.hourly_clicks(_rows(spark, folder))


def hourly_conversions(spark, folder):
    return funnel.hourly_conversions(_rows(spark, folder))


def hourly_qualified(spark, folder):
    return funnel.hourly_qualified(_rows(spark, folder))


def hourly_unqualified(spark, folder):
    return funnel.hourly_unqualified(_rows(spark, folder))


def merge_funnel_metrics(spark, folder):
    rows = _rows(spark, folder)
    return funnel.merge_funnel_metrics(
        funnel.hourly_clicks(rows), funnel.hourly_conversions(rows), funnel.hourly_qualified(rows), funnel.hourly_unqualified(rows)
    )


def hourly_funnel(spark, folder):
    return funnel.hourly_funnel(_rows(spark, folder))


def enrich_with_company(spark, folder):
    t = _tables(spark, folder)
    return enrich.enrich_with_company(funnel.hourly_funnel(funnel.funnel_rows(t.tracking_events())), t.job_table())


def shape_report(spark, folder, loaded_at=DEFAULT_LOADED_AT):
    return enrich.shape_report(enrich_with_company(spark, folder), loaded_at)


def hourly_report(spark, folder, loaded_at=DEFAULT_LOADED_AT):
    t = _tables(spark, folder)
    return P.hourly_report(t.tracking_events(), t.job_table(), loaded_at)


def hourly_report_zero_filled(spark, folder, loaded_at=DEFAULT_LOADED_AT):
    t = _tables(spark, folder)
    return P.hourly_report_zero_filled(t.tracking_events(), t.job_table(), loaded_at)


# --- cursors and marks ------------------------------------------------------------------

def high_water_mark(spark, folder):
    return cursor.high_water_mark(_tables(spark, folder).funnel_report())


def slice_after(spark, folder, at=DEFAULT_SLICE_CURSOR):
    return cursor.slice_after(_tables(spark, folder).tracking_events(), at)


def has_new_rows(spark, folder):
    t = _tables(spark, folder)
    return cursor.has_new_rows(t.funnel_report(), t.tracking_events())


def touched_hours(spark, folder, saved_seq=None):
    return cursor.touched_hours(_tables(spark, folder).tracking_events(), saved_seq)


def seq_high_mark(spark, folder):
    return cursor.seq_high_mark(_tables(spark, folder).tracking_events())


def stale_report_rows(spark, folder, saved_seq=None, loaded_at=DEFAULT_LOADED_AT):
    t = _tables(spark, folder)
    return R.stale_report_rows(t.funnel_report(), t.tracking_events(), t.job_table(), saved_seq, loaded_at)


# --- audits and sketches ----------------------------------------------------------------

def event_date_mismatch(spark, folder):
    return audits.event_date_mismatch(_tables(spark, folder).tracking_events())


def raw_key_collisions(spark, folder):
    return audits.raw_key_collisions(_tables(spark, folder).tracking_events())


def uncounted_tracks(spark, folder):
    return audits.uncounted_tracks(_tables(spark, folder).tracking_events())


def unparsed_bids(spark, folder):
    return audits.unparsed_bids(_tables(spark, folder).tracking_events())


def unmatched_jobs(spark, folder):
    t = _tables(spark, folder)
    return audits.unmatched_jobs(t.tracking_events(), t.job_table())


def multi_company_jobs(spark, folder):
    return audits.multi_company_jobs(_tables(spark, folder).job_table())


def compact_report(spark, folder):
    return audits.compact_report(_tables(spark, folder).funnel_report())


def report_key_duplicates(spark, folder):
    return audits.report_key_duplicates(_tables(spark, folder).funnel_report())


def company_daily_totals(spark, folder):
    return audits.company_daily_totals(_tables(spark, folder).funnel_report())


def report_drift(spark, folder, loaded_at=DEFAULT_LOADED_AT):
    t = _tables(spark, folder)
    return audits.report_drift(t.funnel_report(), P.hourly_report(t.tracking_events(), t.job_table(), loaded_at))


def replace_mode_loss(spark, folder):
    t = _tables(spark, folder)
    return loss.replace_mode_loss(t.tracking_events(), t.funnel_report(), t.tracking_arrivals())


def approx_daily_users(spark, folder):
    return sketches.approx_daily_users(_tables(spark, folder).tracking_events())


def bid_quantiles_daily(spark, folder):
    return sketches.bid_quantiles_daily(_tables(spark, folder).tracking_events())


def visitor_sessions(spark, folder, gap_minutes=30):
    return visitors.visitor_sessions(_tables(spark, folder).tracking_events(), gap_minutes)


def channel_attribution(spark, folder):
    return visitors.channel_attribution(_tables(spark, folder).tracking_events())


def campaign_performance(spark, folder):
    return funnel.campaign_performance(hourly_funnel(spark, folder))


def report_freshness(spark, folder):
    t = _tables(spark, folder)
    return freshness.report_freshness(t.tracking_events(), t.tracking_arrivals(), t.funnel_report())


def refresh_cost_profile(spark, folder):
    t = _tables(spark, folder)
    return freshness.refresh_cost_profile(t.tracking_events(), t.tracking_arrivals())


def company_bills(spark, folder, gap_hours=24):
    t = _tables(spark, folder)
    return billing.company_bills(t.tracking_events(), t.job_table(), gap_hours)


def report_history(spark, folder):
    t = _tables(spark, folder)
    return history.report_history(t.tracking_events(), t.tracking_arrivals())


def spend_forecast(spark, folder, cutoff=DEFAULT_CUTOFF):
    return forecast.spend_forecast(_tables(spark, folder).tracking_events(), cutoff)


def related_jobs(spark, folder, top=10):
    """Store who has seen which job, then find for each job those with the most similar visitors."""
    path = scratch_path(spark, "job-views")
    related.job_views(_tables(spark, folder).tracking_events()).write.parquet(path)
    return related.related_jobs(spark.read.parquet(path), top)


def run_preview(spark, folder, loaded_at=DEFAULT_LOADED_AT):
    t = _tables(spark, folder)
    return R.preview_replace(t.tracking_events(), t.job_table(), t.funnel_report(), loaded_at)


# --- messages ---------------------------------------------------------------------------

def parse_events(spark, folder):
    return parsing.parse_events(_tables(spark, folder).tracking_messages())


def derive_event_time(spark, folder):
    return parsing.derive_event_time(_tables(spark, folder).tracking_messages())


def filter_valid_events(spark, folder):
    return parsing.filter_valid_events(_tables(spark, folder).tracking_messages())


def project_tracking(spark, folder):
    return parsing.project_tracking(_tables(spark, folder).tracking_messages())


def ingest_rejects(spark, folder):
    return parsing.ingest_rejects(_tables(spark, folder).tracking_messages())


def late_event_profile(spark, folder):
    return parsing.late_event_profile(_tables(spark, folder).tracking_messages())


def repeated_payloads(spark, folder):
    return parsing.repeated_payloads(_tables(spark, folder).tracking_messages())


def stream_positions(spark, folder):
    return parsing.stream_positions(_tables(spark, folder).tracking_messages())


def publish_events(spark, folder):
    """Write the message of every current raw row to a folder; the messages written, with their raw keys."""
    path = scratch_path(spark, "messages")
    write_messages(encode_events(keyed.latest_per_key(_tables(spark, folder).tracking_events())), path, "parquet")
    return spark.read.parquet(path)


# --- tables that these jobs write -------------------------------------------------------

def raw_table(spark: SparkSession, name: str) -> RawTable:
    """A new raw table under the checkpoint folder."""
    return RawTable(spark, scratch_path(spark, name))


def seeded_raw(spark: SparkSession, raw: DataFrame) -> RawTable:
    """A new raw table under the checkpoint folder holding the rows of `raw`."""
    table = raw_table(spark, "raw")
    table.append(raw)
    return table


def seeded_report(spark: SparkSession, report: DataFrame) -> ReportTable:
    """A new report table under the checkpoint folder holding `report` as it is, repeats included."""
    table = ReportTable(spark, scratch_path(spark, "report"))
    table.overwrite(report)
    return table


def compact_raw(spark, folder):
    """Rewrite tracking_events to its keyed state in a new table, partition by partition."""
    table = seeded_raw(spark, _tables(spark, folder).tracking_events())
    table.compact()
    return table.versions().select(*S.RAW_COLUMNS)


def write_tracking(spark, folder):
    """Merge every valid message into the keyed state of tracking_events; the messages arrive last."""
    t = _tables(spark, folder)
    table = seeded_raw(spark, t.tracking_events())
    table.merge(parsing.valid_tracking(t.tracking_messages(), S.ARRIVAL_ORDER))
    return table.read()


def upsert_report(spark, folder, loaded_at=DEFAULT_LOADED_AT):
    """Upsert the hourly report of all raw events into a copy of funnel_report by the null-safe report key."""
    t = _tables(spark, folder)
    table = seeded_report(spark, t.funnel_report())
    table.upsert(P.hourly_report(t.tracking_events(), t.job_table(), loaded_at))
    return table.read()


def refresh_report(spark, folder, saved_seq=None, loaded_at=DEFAULT_LOADED_AT):
    """Recompute refresh of a copy of funnel_report; the mark defaults to the midpoint of the sequence range."""
    t = _tables(spark, folder)
    raw = t.tracking_events()
    if saved_seq is None:
        saved_seq = raw.select(cursor.default_saved_seq(raw).alias("s")).first()[0]
    table = seeded_report(spark, t.funnel_report())
    state = SeqState(spark, scratch_path(spark, "refresh-state"))
    R.refresh_report(spark, raw, t.job_table(), table, loaded_at, saved_seq=saved_seq, state=state)
    return table.read()


def _replace_run(spark, folder, loaded_at):
    t = _tables(spark, folder)
    table = seeded_report(spark, t.funnel_report())
    result = R.refresh_report_replace(spark, t.tracking_events(), t.job_table(), table, loaded_at)
    return table, result


def refresh_report_replace(spark, folder, loaded_at=DEFAULT_LOADED_AT):
    """The literal refresh (cursor = latest load time, upsert of the slice) applied to a copy of funnel_report."""
    return _replace_run(spark, folder, loaded_at)[0].read()


def run_summary(spark, folder, loaded_at=DEFAULT_LOADED_AT):
    """Rows written and status line of one literal refresh run."""
    result = _replace_run(spark, folder, loaded_at)[1]
    return spark.createDataFrame([(result.rows_written, result.status)], "rows_written bigint, status string")


def anonymise_inactive_visitors(spark, folder, days=7):
    """Write tracking_events to a new table by event_date, without the identifiers of visitors long gone."""
    table = PartitionedTable(spark, scratch_path(spark, "raw-anonymised"), S.RAW_SCHEMA, "event_date")
    table.replace(visitors.anonymise_inactive_visitors(_tables(spark, folder).tracking_events(), days))
    return table.read()


def mysql_upsert_script(spark, folder, loaded_at=DEFAULT_LOADED_AT):
    """Write the hourly report as text files of MySQL statements; the statements written."""
    path = scratch_path(spark, "report-script")
    mysql_upsert_statements(hourly_report(spark, folder, loaded_at)).write.text(path)
    return spark.read.text(path).withColumnRenamed("value", "statement")


def rebuild_report(spark, folder, loaded_at=DEFAULT_LOADED_AT):
    """Full rebuild of the report from all raw events; no old row survives."""
    t = _tables(spark, folder)
    table = seeded_report(spark, t.funnel_report())
    R.rebuild_report(t.tracking_events(), t.job_table(), table, loaded_at)
    return table.read().select(*S.REPORT_COLUMNS)


def refresh_in_batches(spark, folder, k=4, loaded_at=DEFAULT_LOADED_AT):
    """Append tracking_events in k sequence ranges, refreshing after each; the result does not depend on k."""
    t = _tables(spark, folder)
    events = t.tracking_events()
    report = seeded_report(spark, t.funnel_report())
    raw = raw_table(spark, "raw-batches")
    state = SeqState(spark, scratch_path(spark, "refresh-state"))
    for lo, hi in R.seq_ranges(events, k):
        raw.append(events.where((F.col(S.SEQ) > lo) & (F.col(S.SEQ) <= hi)))
        R.refresh_from_table(raw, t.job_table(), report, loaded_at, state=state)
    return report.read()


# --- streams ------------------------------------------------------------------------------

def _message_stream(spark, folder, **options):
    return SI.read_event_stream(spark, "parquet", f"{folder.rstrip('/')}/{MESSAGES}", **options)


def read_event_stream(spark, folder):
    """Stream every record of tracking_messages, unparsed, into a record table."""
    _tables(spark, folder)
    out, checkpoint = scratch_path(spark, "records"), scratch_path(spark, "records-checkpoint")
    query = (_message_stream(spark, folder).writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(S.MESSAGE_SCHEMA).parquet(out)


def stream_ingest(spark, folder):
    """Stream tracking_messages from the earliest record into a new keyed raw table."""
    _tables(spark, folder)
    raw = raw_table(spark, "raw-stream")
    SI.stream_ingest(_message_stream(spark, folder), raw, scratch_path(spark, "ingest-checkpoint"),
                     rejects_path=scratch_path(spark, "rejects"))
    return raw.read()


def ingest_and_refresh(spark, folder, loaded_at=DEFAULT_LOADED_AT):
    """Drain the message stream into the keyed raw table, then refresh the hours the messages touched."""
    t = _tables(spark, folder)
    raw = seeded_raw(spark, t.tracking_events())
    report = seeded_report(spark, t.funnel_report())
    state = SeqState(spark, scratch_path(spark, "refresh-state"))
    state.save(raw.touched_since(None)[1])
    run_pipeline(_message_stream(spark, folder), raw, t.job_table(), report,
                 scratch_path(spark, "ingest-checkpoint"), loaded_at, state=state)
    return report.read()


def stream_hourly_funnel(spark, folder):
    """Keep the hourly funnel current from the message stream; the funnel table after every message."""
    _tables(spark, folder)
    raw = raw_table(spark, "raw-funnel")
    table = SF.FunnelTable(spark, scratch_path(spark, "funnel"))
    SF.stream_hourly_funnel(_message_stream(spark, folder), raw, table, scratch_path(spark, "funnel-checkpoint"))
    return table.read()


def budget_alerts(spark, folder, budget=50):
    """Watch the message stream for campaigns whose click spend for a day reaches the budget; the alerts raised."""
    _tables(spark, folder)
    raw, alerts = raw_table(spark, "raw-budget"), SB.alert_table(spark, scratch_path(spark, "alerts"))
    SB.budget_alerts(_message_stream(spark, folder), raw, alerts, scratch_path(spark, "alerts-checkpoint"), budget)
    return alerts.read()


def replay_tracking(spark, folder, published_at=DEFAULT_LOADED_AT):
    """Publish the current raw rows in sequence order and ingest the messages into a new raw table."""
    t = _tables(spark, folder)
    current = keyed.latest_per_key(t.tracking_events())
    records_path = scratch_path(spark, "replay-records")
    as_records(encode_events(current, [S.SEQ]), S.SEQ, published_at).write.option("compression", "zstd").parquet(records_path)
    raw = raw_table(spark, "raw-replay")
    stream = SI.read_event_stream(spark, "parquet", records_path)
    SI.stream_ingest(stream, raw, scratch_path(spark, "replay-checkpoint"))
    return raw.read()
