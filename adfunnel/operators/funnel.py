"""The hourly funnel: clicks, mean bid, spend, conversions, qualified and unqualified applications.

Input is the keyed raw state.  `hourly_funnel` computes all six measures in one
aggregate over one scan; the four single-stage aggregates and their full outer merge
give the same rows and exist for callers that need one stage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel import schemas as S
from adfunnel.functions.bids import bid_value
from adfunnel.functions.time import event_hour, utc_date
from adfunnel.operators.keyed import latest_per_key

FUNNEL_INPUT_COLUMNS = ["create_time", "ts", "job_id", "custom_track", "bid", "campaign_id", "group_id", "publisher_id"]
GRAIN_IDS = ["publisher_id", "campaign_id", "group_id"]


def select_funnel_input(current: DataFrame) -> DataFrame:
    """The eight columns the report needs, rows with a job only (an empty job_id is kept)."""
    return current.where(F.col("job_id").isNotNull()).select(*FUNNEL_INPUT_COLUMNS)


def filter_event_type(df: DataFrame) -> DataFrame:
    """Rows of the four counted types, matched exactly: case and spaces matter."""
    return df.where(F.col("custom_track").isin(*S.COUNTED_TRACKS))


def fill_defaults(df: DataFrame) -> DataFrame:
    """Missing grain ids become '0'; a missing click bid becomes '0'.  Empty strings stay."""
    filled = {c: F.coalesce(F.col(c), F.lit(S.MISSING_ID)) for c in GRAIN_IDS}
    filled["bid"] = F.when(F.col("custom_track") == S.CLICK, F.coalesce(F.col("bid"), F.lit("0"))).otherwise(F.col("bid"))
    return df.withColumns(filled)


def bucket_by_hour(df: DataFrame) -> DataFrame:
    """Adds the UTC calendar date and hour (0-23) of ts."""
    return df.withColumns({"date": utc_date(F.col("ts")), "hour": event_hour(F.col("ts"))})


def funnel_rows(raw: DataFrame, columns: list[str] | None = None, key: list[str] | None = None) -> DataFrame:
    """Raw table -> counted, defaulted, bucketed rows: the input of every hourly aggregate.

    Only the columns the aggregates read are carried through the keyed state, so the
    scan reads those columns and the shuffle moves nothing else.  `key` is the raw key
    (event_date, ts, job_id by default; add create_time to keep distinct events that
    share a second and a job).
    """
    columns = columns or ["ts", "job_id", "custom_track", "bid", "campaign_id", "group_id", "publisher_id"]
    current = latest_per_key(raw.where(F.col("job_id").isNotNull()), key=key, carry=columns)
    return bucket_by_hour(fill_defaults(filter_event_type(current.select(*columns))))


def _click_measures(track: Column) -> list[Column]:
    cost = F.when(track == S.CLICK, bid_value(F.col("bid")))
    spend = F.sum(cost).cast("double")
    return [
        (spend / F.count(cost)).alias("bid_set"),
        spend.alias("spend_hour"),
        F.nullif(F.count_if(track == S.CLICK), F.lit(0)).cast("bigint").alias("clicks"),
    ]


def _stage_count(track: Column, value: str, name: str) -> Column:
    return F.nullif(F.count_if(track == value), F.lit(0)).cast("bigint").alias(name)


def hourly_funnel(rows: DataFrame) -> DataFrame:
    """All six measures per grain in one aggregate.  A stage without events is NULL, not 0."""
    track = F.col("custom_track")
    return rows.groupBy(*S.GRAIN).agg(
        *_click_measures(track),
        _stage_count(track, S.CONVERSION, "conversions"),
        _stage_count(track, S.QUALIFIED, "qualified"),
        _stage_count(track, S.UNQUALIFIED, "unqualified"),
    )


def hourly_clicks(rows: DataFrame) -> DataFrame:
    """Per grain: clicks, spend_hour (sum of numeric bids) and bid_set (their mean)."""
    clicks = rows.where(F.col("custom_track") == S.CLICK)
    return clicks.groupBy(*S.GRAIN).agg(*_click_measures(F.col("custom_track")))


def _hourly_stage(rows: DataFrame, track: str, name: str) -> DataFrame:
    return rows.where(F.col("custom_track") == track).groupBy(*S.GRAIN).agg(F.count(F.lit(1)).alias(name))


def hourly_conversions(rows: DataFrame) -> DataFrame:
    """Per grain: number of 'conversion' events."""
    return _hourly_stage(rows, S.CONVERSION, "conversions")


def hourly_qualified(rows: DataFrame) -> DataFrame:
    """Per grain: number of 'qualified' events."""
    return _hourly_stage(rows, S.QUALIFIED, "qualified")


def hourly_unqualified(rows: DataFrame) -> DataFrame:
    """Per grain: number of 'unqualified' events."""
    return _hourly_stage(rows, S.UNQUALIFIED, "unqualified")


def merge_funnel_metrics(clicks: DataFrame, conversions: DataFrame, qualified: DataFrame, unqualified: DataFrame) -> DataFrame:
    """Full outer merge of the four stage aggregates on the grain.

    Each input holds at most one row per grain, so the merge is a union followed by one
    aggregate per grain: one shuffle instead of three chained full outer joins, each of
    which would re-shuffle on the coalesced keys.  A stage without a row stays NULL.
    """
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [clicks, conversions, qualified, unqualified])
    return merged.groupBy(*S.GRAIN).agg(
        F.max("bid_set").alias("bid_set"),
        F.max("spend_hour").alias("spend_hour"),
        F.max("clicks").cast("bigint").alias("clicks"),
        F.max("conversions").cast("bigint").alias("conversions"),
        F.max("qualified").cast("bigint").alias("qualified"),
        F.max("unqualified").cast("bigint").alias("unqualified"),
    )


def campaign_performance(funnel: DataFrame) -> DataFrame:
    """Daily cost and conversion figures per campaign and publisher, with subtotals per campaign and per day.

    `level` tells the rows apart: 'publisher', 'campaign' or 'day'.  A ratio is NULL when its divisor is 0.
    """
    ids = ["date", "campaign_id", "publisher_id"]
    level = F.when(F.grouping("campaign_id") == 1, "day").when(F.grouping("publisher_id") == 1, "campaign").otherwise("publisher")
    counts = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("clicks", "conversions", "qualified", "unqualified")]
    totals = funnel.groupingSets([ids, ids[:2], ids[:1]], *ids).agg(level.alias("level"), *counts, F.coalesce(F.sum("spend_hour"), F.lit(0.0)).alias("spend"))
    return totals.select(
        "level", F.col("date").alias("dates"), "campaign_id", "publisher_id", "clicks", "conversions", "qualified", "unqualified", "spend",
        F.try_divide("spend", "clicks").alias("cost_per_click"),
        F.try_divide("spend", "conversions").alias("cost_per_conversion"),
        F.try_divide("conversions", "clicks").alias("conversion_rate"),
    )
