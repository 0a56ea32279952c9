"""Column expressions shared by the operators; all are Spark built-ins."""

from adfunnel.functions.bids import bid_value, is_numeric_bid
from adfunnel.functions.time import event_hour, parse_event_time, utc_date

__all__ = ["bid_value", "is_numeric_bid", "event_hour", "parse_event_time", "utc_date"]
