"""Hand-built tracking messages and dimension rows for the worked examples (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from adfunnel import schemas as S

DAY = "2025-10-01"

# (arrival, time of day, job_id, custom_track, bid, publisher_id)
EVENTS = [
    (1, "10:00:05", "J2052", "click", "2.0", "PUB001"),
    (2, "10:01:00", "J2052", "click", None, "PUB001"),
    (3, "10:02:00", "J2052", "click", "abc", "PUB001"),
    (4, "10:03:00", "J2052", "click", "4.0", "PUB001"),
    (5, "10:07:00", "J2052", "conversion", "3.0", "PUB001"),
    (6, "10:59:59", "J2117", "qualified", "1.0", None),
    (7, "11:00:00", "J2117", "click", "1.5", "PUB002"),
    (8, "11:00:00", "J2117", "unqualified", "1.5", "PUB002"),
    (9, "11:10:00", "J2000", "click", "5.0", "PUB001"),
    (10, "11:11:00", "J2052", "Click", "5.0", "PUB001"),
    (11, "junk", "J2052", "click", "5.0", "PUB001"),
    (12, "11:12:00", None, "click", "5.0", "PUB001"),
]

JOBS = [("G01", "J2052", "CAMP001", "COMP002"), ("G01", "J2117", "CAMP001", "COMP002"),
        ("G01", "J2117", "CAMP001", "COMP002"), ("G01", "J2117", "CAMP001", "COMP003")]


def payload(arrival, clock, job, track, bid, publisher) -> bytes:
    fields = {f: None for f in S.EVENT_FIELDS}
    fields.update({"create_time": f"ct-{arrival}", "job_id": job, "custom_track": track, "bid": bid,
                   "publisher_id": publisher, "campaign_id": "CAMP001", "group_id": "G01",
                   "ts": clock if clock == "junk" else f"{DAY} {clock}"})
    return json.dumps(fields).encode("utf-8")


def messages(spark, rows=EVENTS, extra=()):
    base = dt.datetime(2025, 10, 1, 12, 0, 0)
    records = [(0, a, base + dt.timedelta(seconds=a), payload(a, *rest)) for a, *rest in rows]
    records += [(0, 1000 + i, base + dt.timedelta(seconds=1000 + i), v) for i, v in enumerate(extra)]
    return spark.createDataFrame(records, S.MESSAGE_SCHEMA)


def jobs(spark, rows=JOBS):
    return spark.createDataFrame(rows, S.JOB_SCHEMA)
