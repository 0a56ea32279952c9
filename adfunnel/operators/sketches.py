"""Approximate per-day statistics: distinct visitors and bid quantiles.

Both use mergeable sketches (HyperLogLog, which stays small for small groups, and Spark's quantile summaries) that combine
map-side, so a hot job or publisher never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel import schemas as S
from adfunnel.functions.bids import bid_value
from adfunnel.operators.funnel import funnel_rows

# Base-2 logarithm of the buckets a visitor sketch grows to: an error of about 0.7%.
USERS_LOG_BUCKETS = 14
# Accuracy of the bid quantiles: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_daily_users(raw: DataFrame, log_buckets: int = USERS_LOG_BUCKETS) -> DataFrame:
    """Per job and UTC day of counted events: exact event count and estimated distinct non-NULL uids."""
    rows = funnel_rows(raw, ["ts", "job_id", "custom_track", "bid", "campaign_id", "group_id", "publisher_id", "uid"])
    return rows.groupBy("job_id", F.col("date").alias("dates")).agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_estimate(F.hll_sketch_agg("uid", log_buckets)).cast("double").alias("users"),
    )


def bid_quantiles_daily(raw: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per publisher and UTC day: number of numeric click bids and their approximate median and 90th percentile."""
    clicks = funnel_rows(raw).where(F.col("custom_track") == S.CLICK)
    bids = clicks.select("publisher_id", F.col("date").alias("dates"), bid_value(F.col("bid")).alias("bid"))
    quantiles = F.percentile_approx("bid", [0.5, 0.9], accuracy)
    per_day = bids.where(F.col("bid").isNotNull()).groupBy("publisher_id", "dates").agg(
        F.count(F.lit(1)).alias("bids"), quantiles.alias("_q")
    )
    return per_day.select("publisher_id", "dates", "bids", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
