"""Bid parsing.

A bid is numeric when, spaces around it ignored, it is an optional sign, digits with an
optional fraction and an optional exponent.  'NaN', 'n/a', '1,5', empty and other text
are not numeric.  Bids are doubles, so very large and very small ones count as given.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_BID_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *$"


def is_numeric_bid(bid: Column) -> Column:
    """True when the bid text is a number; NULL bids give NULL."""
    return bid.rlike(NUMERIC_BID_PATTERN)


def bid_value(bid: Column) -> Column:
    """The bid as a double, NULL when it is not numeric."""
    return F.when(is_numeric_bid(bid), F.trim(bid).try_cast("double"))


def exact_bid(bid: Column) -> Column:
    """The bid as a decimal number with 12 places, for sums that rise and fall; NULL when it is not numeric or has over 16 digits before the point."""
    return F.when(is_numeric_bid(bid), F.trim(bid).try_cast("decimal(28,12)"))
