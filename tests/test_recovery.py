"""Recovery: a stream batch that fails before its commit is replayed harmlessly; a refresh
that fails before saving its mark is simply run again."""

import datetime as dt
import json
import shutil

import pytest
from pyspark.sql import functions as F

from adfunnel import schemas as S
from adfunnel.plans.refresh import refresh_report
from adfunnel.session import scratch_path
from adfunnel.sources.raw_store import RawTable
from adfunnel.streaming import ingest as SI
from tests.compare import norm


def bag(df, drop=(S.SEQ, "id")):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def made_up_records(spark, n=60):
    """Made-up tracking messages: three partitions, keys that repeat, a retry, a broken payload."""
    base = dt.datetime(2026, 6, 1, 8, 0, 0)
    rows = []
    for i in range(n):
        fields = {f: None for f in S.EVENT_FIELDS}
        fields.update({"job_id": f"J{i % 7}", "custom_track": ["click", "conversion", "view"][i % 3],
                       "bid": str(1 + i % 5), "ts": (base + dt.timedelta(minutes=i % 20)).strftime("%Y-%m-%d %H:%M:%S"),
                       "publisher_id": f"PUB{i % 2}", "create_time": f"ct-{i}"})
        rows.append((i % 3, 100 + i, base + dt.timedelta(seconds=30 * i), json.dumps(fields).encode()))
    rows.append((0, 999, base + dt.timedelta(hours=2), rows[5][3]))
    rows.append((1, 999, base + dt.timedelta(hours=2), b'{"job_id": "J1", "ts": '))
    return spark.createDataFrame(rows, S.MESSAGE_SCHEMA)


def write_pieces(spark, records, pieces):
    folder = scratch_path(spark, "records")
    ordered = records.withColumn("_p", (F.col("offset") % pieces))
    for p in range(pieces):
        ordered.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(folder)
    return folder


class FailOnce(SI.IngestBatch):
    """Merges the batch, then fails before the stream can commit it, once."""

    failed = False
    fail_batch = 1

    def __call__(self, batch, batch_id):
        super().__call__(batch, batch_id)
        if batch_id == self.fail_batch and not type(self).failed:
            type(self).failed = True
            raise RuntimeError("stopped before commit")


def test_replayed_batch_leaves_the_same_table(spark):
    records = made_up_records(spark)
    folder = write_pieces(spark, records, 3)
    clean = RawTable(spark, scratch_path(spark, "raw-clean"))
    SI.stream_ingest(SI.read_event_stream(spark, "parquet", folder, maxFilesPerTrigger="1"), clean,
                     scratch_path(spark, "ck-clean"))
    raw = RawTable(spark, scratch_path(spark, "raw-fail"))
    checkpoint = scratch_path(spark, "ck-fail")
    stream = SI.read_event_stream(spark, "parquet", folder, maxFilesPerTrigger="1")
    query = stream.writeStream.foreachBatch(FailOnce(raw)).option("checkpointLocation", checkpoint)
    with pytest.raises(Exception):
        query.trigger(availableNow=True).start().awaitTermination()
    SI.stream_ingest(SI.read_event_stream(spark, "parquet", folder, maxFilesPerTrigger="1"), raw, checkpoint)
    assert bag(raw.read()) == bag(clean.read())
    seqs = raw.read().agg(F.count(S.SEQ), F.count("*")).first()
    assert seqs[0] == seqs[1]


def test_reject_counts_survive_a_replayed_batch(spark):
    records = made_up_records(spark)
    folder = write_pieces(spark, records, 3)
    raw = RawTable(spark, scratch_path(spark, "raw-rejects"))
    checkpoint, rejects = scratch_path(spark, "ck-rejects"), scratch_path(spark, "rejects")
    class FailOnceCounting(FailOnce):
        # The broken payload sits in the first file, so the first batch is the one replayed.
        failed = False
        fail_batch = 0

    stream = SI.read_event_stream(spark, "parquet", folder, maxFilesPerTrigger="1")
    import hashlib
    tag = hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:16]
    query = stream.writeStream.foreachBatch(FailOnceCounting(raw, rejects, tag)).option("checkpointLocation", checkpoint)
    with pytest.raises(Exception):
        query.trigger(availableNow=True).start().awaitTermination()
    SI.stream_ingest(SI.read_event_stream(spark, "parquet", folder, maxFilesPerTrigger="1"), raw, checkpoint,
                     rejects_path=rejects)
    totals = {r.reason: r.messages for r in SI.read_rejects(spark, rejects).collect()}
    assert totals == {"bad_payload": 1, "bad_time": 0, "no_job": 0}
