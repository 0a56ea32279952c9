"""Forecast of clicks and spend for the coming hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel import schemas as S
from adfunnel.functions.bids import bid_value
from adfunnel.functions.time import event_hour, timestamp_literal, utc_date
from adfunnel.operators.funnel import funnel_rows

# After so many days a day's clicks have half the weight.
HALF_LIFE_DAYS = 7
DAY = 86_400_000_000


def spend_forecast(raw: DataFrame, cutoff, hours: int = 48) -> DataFrame:
    """Expected clicks and spend per campaign for each of the `hours` hours from `cutoff`, learned from the events before it.

    A campaign's clicks a day, of which recent days weigh more, are spread over the hours of the day as the clicks of all
    campaigns are: a single campaign has too few in an hour to show its own pattern.  Spend is clicks times the campaign's
    mean cost per click, where a bid that is not numeric costs nothing.
    """
    start = timestamp_literal(cutoff)
    clicks = funnel_rows(raw.where(F.col("ts") < start)).where(F.col("custom_track") == S.CLICK)
    age = F.floor((F.unix_micros(start) - F.unix_micros("ts") - 1) / DAY)
    by_hour = clicks.withColumn("age", age).groupBy("campaign_id", "hour").agg(
        F.sum(F.pow(F.lit(0.5), F.col("age") / HALF_LIFE_DAYS)).alias("weight"),
        F.max("age").alias("oldest"),
        F.count(F.lit(1)).alias("clicks"),
        F.sum(F.coalesce(bid_value(F.col("bid")), F.lit(0.0))).alias("cost"),
    )
    # Sum of the weights of a campaign's days, a geometric series.
    fade = 0.5 ** (1 / HALF_LIFE_DAYS)
    days = (1 - F.pow(F.lit(fade), F.max("oldest") + 1)) / (1 - fade)
    campaigns = by_hour.groupBy("campaign_id").agg((F.sum("weight") / days).alias("daily"), (F.sum("cost") / F.sum("clicks")).alias("cost_per_click"))
    profile = by_hour.groupBy(F.col("hour").alias("hours")).agg((F.sum("weight") / by_hour.agg(F.sum("weight")).scalar()).alias("share"))
    coming = F.explode(F.sequence(start, start + F.make_dt_interval(hours=F.lit(hours - 1)), F.make_dt_interval(hours=F.lit(1))))
    grid = campaigns.select("*", coming.alias("at")).withColumns({"dates": utc_date(F.col("at")), "hours": event_hour(F.col("at"))})
    # The profile has at most 24 rows.
    expected = grid.join(F.broadcast(profile), "hours", "left").withColumn("clicks", F.col("daily") * F.coalesce("share", F.lit(0.0)))
    return expected.select("campaign_id", "dates", "hours", "clicks", (F.col("clicks") * F.col("cost_per_click")).alias("spend"))
