"""Messages to a current report in one repeatable job: drain the stream, then refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adfunnel import schemas as S
from adfunnel.plans.refresh import RefreshResult, refresh_from_table
from adfunnel.sources.raw_store import RawTable
from adfunnel.sources.report_store import ReportTable, SeqState
from adfunnel.streaming.ingest import stream_ingest


def run_pipeline(messages: DataFrame, raw: RawTable, jobs: DataFrame, report: ReportTable, checkpoint: str, loaded_at,
                 state: SeqState | None = None, rejects_path: str | None = None, sources: str = S.DEFAULT_SOURCE) -> RefreshResult:
    """Ingest every message the stream holds now (a bounded run), then recompute the hours they touched.

    The refresh starts only after the ingest finished.  `state` keeps what the report already holds.
    """
    stream_ingest(messages, raw, checkpoint, rejects_path=rejects_path, available_now=True)
    return refresh_from_table(raw, jobs, report, loaded_at, state=state, sources=sources)
