"""Command line for the jobs, for spark-submit or python -m adfunnel.

  ingest    drain a message source (record files or Kafka) into the raw table
  refresh   recompute the report hours touched since the saved mark (or the literal replace rule)
  pipeline  ingest, then refresh
  rebuild   rebuild the whole report from the raw table
  compact   rewrite the raw table to one row per key
  report    write the hourly report of the raw table to a folder

`refresh --stores` takes --raw, --jobs and --report as JSON settings of any Spark source, for example
'{"format": "jdbc", "options": {"url": "jdbc:mysql://db/report", "dbtable": "events"}}'.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from adfunnel import schemas as S
from adfunnel.plans import refresh as R
from adfunnel.plans.pipeline import run_pipeline
from adfunnel.plans.report import hourly_report
from adfunnel.session import build_session
from adfunnel.sources.raw_store import RawTable
from adfunnel.sources.report_store import ReportTable, SeqState
from adfunnel.sources.stores import Store, stored_report
from adfunnel.sources.tables import read_jobs
from adfunnel.streaming.ingest import read_event_stream, stream_ingest


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def _stream(spark, args):
    options = dict(kv.split("=", 1) for kv in args.option or [])
    if args.source == "kafka":
        return read_event_stream(spark, "kafka", starting=args.starting, **options)
    return read_event_stream(spark, args.source, args.messages, **options)


def main(argv: list[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="adfunnel", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=["ingest", "refresh", "pipeline", "rebuild", "compact", "report"])
    parser.add_argument("--raw", required=True, help="raw event table folder")
    parser.add_argument("--report", help="report table folder")
    parser.add_argument("--jobs", help="job dimension (Parquet)")
    parser.add_argument("--state", help="folder of the saved sequence mark")
    parser.add_argument("--checkpoint", help="stream checkpoint folder")
    parser.add_argument("--rejects", help="folder collecting rejected-message counts")
    parser.add_argument("--messages", help="folder of stored stream records, for file sources")
    parser.add_argument("--source", default="parquet", help="kafka, or a file format of stored records")
    parser.add_argument("--starting", default="latest", help="Kafka starting offsets on a first start")
    parser.add_argument("--option", action="append", help="source option key=value, repeatable")
    parser.add_argument("--mode", choices=["recompute", "replace"], default="recompute")
    parser.add_argument("--loaded-at", default=None, help="load time stamped on report rows (UTC); now by default")
    parser.add_argument("--sources-tag", default=S.DEFAULT_SOURCE)
    parser.add_argument("--out", help="output folder of the report job")
    parser.add_argument("--prune-dates", action="store_true",
                        help="replace mode: skip raw date partitions before the cursor's date (tables this ingest wrote)")
    parser.add_argument("--stores", action="store_true", help="refresh: tables are named by JSON settings, not folders")
    args = parser.parse_args(argv)

    spark = build_session()
    loaded_at = args.loaded_at or _now()
    if args.stores:
        if args.job != "refresh" or args.mode != "recompute" or not (args.jobs and args.report and args.state):
            parser.error("--stores needs refresh in recompute mode, with --jobs, --report and --state")
        raw, jobs, report = (Store(**json.loads(text)) for text in (args.raw, args.jobs, args.report))
        out = R.refresh_report(spark, raw.read(spark, S.RAW_SCHEMA), jobs.read(spark, S.JOB_SCHEMA), stored_report(spark, report), loaded_at,
                               state=SeqState(spark, args.state), sources=args.sources_tag)
        result = {"job": args.job, "rows_written": out.rows_written, "status": out.status, "saved_seq": out.saved_seq}
        print(json.dumps(result))
        return result
    raw = RawTable(spark, args.raw)
    result: dict = {"job": args.job}
    if args.job in ("refresh", "pipeline", "rebuild", "report") and not args.jobs:
        parser.error("--jobs is required")
    jobs = read_jobs(spark, args.jobs) if args.jobs else None
    report = ReportTable(spark, args.report) if args.report else None
    state = SeqState(spark, args.state) if args.state else None
    if args.job == "ingest":
        stream_ingest(_stream(spark, args), raw, args.checkpoint, rejects_path=args.rejects)
    elif args.job == "pipeline":
        out = run_pipeline(_stream(spark, args), raw, jobs, report, args.checkpoint, loaded_at, state=state,
                           rejects_path=args.rejects, sources=args.sources_tag)
        result.update(rows_written=out.rows_written, status=out.status, saved_seq=out.saved_seq)
    elif args.job == "refresh":
        if args.mode == "replace":
            out = R.refresh_report_replace(spark, raw.versions(), jobs, report, loaded_at, args.sources_tag,
                                           prune_dates=args.prune_dates)
        else:
            out = R.refresh_from_table(raw, jobs, report, loaded_at, state=state, sources=args.sources_tag)
        result.update(rows_written=out.rows_written, status=out.status, saved_seq=out.saved_seq)
    elif args.job == "rebuild":
        result["rows"] = R.rebuild_report(raw.versions(), jobs, report, loaded_at, args.sources_tag)
    elif args.job == "compact":
        raw.compact()
    elif args.job == "report":
        hourly_report(raw.versions(), jobs, loaded_at, args.sources_tag).write.mode("errorifexists").partitionBy("dates").parquet(args.out)
    print(json.dumps(result, default=str))
    return result


if __name__ == "__main__":
    main()
