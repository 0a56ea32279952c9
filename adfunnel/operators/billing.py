"""Monthly bills: what each company pays for the clicks on its jobs."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel import schemas as S
from adfunnel.functions.bids import bid_value
from adfunnel.functions.time import utc_date
from adfunnel.operators.enrich import job_companies
from adfunnel.operators.joins import small_side_join
from adfunnel.operators.keyed import latest_per_key


def mark_charged(clicks: DataFrame, gap_hours: float) -> DataFrame:
    """Adds `charged` to clicks with a uid: false where the visitor has a charged click on the job less than the gap before.

    Whether a click is charged depends on the one charged before it, so a visitor's clicks on a job are read in order.
    They pass as a sorted stream of which only the last charged click is remembered, however many there are.
    """
    gap = round(gap_hours * 3_600_000_000)

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair, last = None, 0
        for batch in batches:
            charged = []
            for uid, job, at in zip(batch["uid"], batch["job_id"], batch["at"], strict=True):
                charged.append((uid, job) != pair or at - last >= gap)
                if charged[-1]:
                    pair, last = (uid, job), at
            yield batch.assign(charged=charged)

    timed = clicks.withColumn("at", F.unix_micros("ts")).drop("ts")
    ordered = timed.repartition("uid", "job_id").sortWithinPartitions("uid", "job_id", "at", S.SEQ)
    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in ordered.schema)
    return ordered.mapInPandas(mark, f"{columns}, charged boolean")


def company_bills(raw: DataFrame, jobs: DataFrame, gap_hours: float = 24) -> DataFrame:
    """Clicks, charged clicks and amount per month (its first day), company and job.

    A visitor's repeated clicks on a job are charged once per gap; clicks without a uid are all charged.  A charged
    click costs its bid, or nothing if that is not numeric.  The companies of a job pay equal shares; what nobody
    can be billed for stands under a NULL company.
    """
    current = latest_per_key(raw.where("job_id IS NOT NULL"), carry=["uid", "custom_track", "bid"]).where(F.col("custom_track") == S.CLICK)
    clicks = current.select("uid", "job_id", "ts", S.SEQ, F.trunc(utc_date(F.col("ts")), "month").alias("month"), F.coalesce(bid_value(F.col("bid")), F.lit(0.0)).alias("cost"))
    columns = ["month", "job_id", "cost", "charged"]
    known = mark_charged(clicks.where("uid IS NOT NULL"), gap_hours).select(*columns)
    strangers = clicks.where("uid IS NULL").withColumn("charged", F.lit(True)).select(*columns)
    totals = known.unionByName(strangers).groupBy("month", "job_id").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_if("charged").alias("charged"), F.sum(F.when(F.col("charged"), F.col("cost")).otherwise(0.0)).alias("cost")
    )
    owners = job_companies(jobs).where("company_id IS NOT NULL")
    shares = owners.join(owners.groupBy("job_id").agg(F.count(F.lit(1)).alias("owners")), "job_id")
    return small_side_join(totals, shares, "job_id", "left").select(
        "month", "company_id", "job_id", "clicks", "charged", (F.col("cost") / F.coalesce("owners", F.lit(1))).alias("amount")
    )
