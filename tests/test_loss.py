"""replace_mode_loss against a brute force over made-up rows."""

import datetime as dt

from adfunnel import schemas as S
from adfunnel.operators.loss import replace_mode_loss


def raw_rows(spark, rows):
    """Made-up raw rows: (sequence, minute of the day, job, event type)."""
    full = []
    for seq, clock, job, track in rows:
        ts = dt.datetime(2026, 6, 1) + dt.timedelta(minutes=clock)
        values = {c: None for c in S.RAW_COLUMNS}
        values.update({"event_date": ts.date(), "ts": ts, "job_id": job, "custom_track": track, S.SEQ: seq})
        full.append(tuple(values[c] for c in S.RAW_COLUMNS))
    return spark.createDataFrame(full, S.RAW_SCHEMA)


def report_rows(spark, run_minutes):
    base = dt.datetime(2026, 6, 1)
    rows = [(i, "J", base.date(), 0, "P", "C", "G", None, None, None, None, None, None, None,
             base + dt.timedelta(minutes=m, seconds=0.25), "Cassandra") for i, m in enumerate(run_minutes)]
    return spark.createDataFrame(rows, S.REPORT_SCHEMA)


def stored(spark, minutes):
    base = dt.datetime(2026, 6, 1)
    rows = [(seq, base + dt.timedelta(minutes=m)) for seq, m in minutes.items()]
    return spark.createDataFrame(rows, f"{S.SEQ} bigint, stored_at timestamp")


def brute(rows, run_minutes, minutes):
    lost = {}
    for seq, minute, job, track in rows:
        if track in S.COUNTED_TRACKS and seq in minutes:
            n = sum(1 for r in run_minutes if minute <= r < minutes[seq])
            if n:
                lost[(seq, job)] = n
    return lost


def test_matches_brute_force(spark):
    # seq, minute of the day, job, type; seq 4 and 7 arrive late, seq 6 is not counted.
    rows = [(1, 5, "J1", "click"), (2, 20, "J1", "click"), (3, 61, "J2", "conversion"), (4, 10, "J1", "click"),
            (5, 130, "J3", "qualified"), (6, 15, "J3", "view"), (7, 50, "J2", "click"), (8, 200, "J1", "click"),
            (9, 199, "J4", "unqualified"), (10, 100_000, "J5", "click"), (11, 201, "J1", "click")]
    # Seq 10 is dated far ahead, seq 9 is missing from the log.
    minutes = {1: 6, 2: 21, 3: 61, 4: 62, 5: 131, 6: 132, 7: 133, 8: 201, 10: 202, 11: 203}
    runs = [0, 30, 60, 90, 120, 180]
    got = replace_mode_loss(raw_rows(spark, rows), report_rows(spark, runs), stored(spark, minutes)).collect()
    assert {(r[S.SEQ], r.job_id): r.runs_passed for r in got} == brute(rows, runs, minutes)


def test_no_runs_no_loss(spark):
    rows = [(1, 5, "J1", "click"), (2, 1, "J1", "click")]
    empty = spark.createDataFrame([], S.REPORT_SCHEMA)
    assert replace_mode_loss(raw_rows(spark, rows), empty, stored(spark, {1: 5, 2: 6})).count() == 0
