"""Event-time parsing.

Accepted text: 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-ddTHH:mm:ss', each with an optional
fraction of a second and an optional zone, 'Z' or '+HH:mm' / '-HH:mm'; surrounding
spaces are ignored.  Text without a zone is UTC.  Anything else (date only, digits,
words, month 13, hour 99) gives NULL, never an error, also under ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an accepted event time, checked before the value is parsed.
EVENT_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)
ZONE_SUFFIX_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def parse_event_time(text: Column) -> Column:
    """Parse event-time text into a timestamp (an instant), NULL when the text is not valid."""
    trimmed = F.trim(text)
    # Zone-less text is UTC: state the zone so the result does not depend on the session zone.
    zoned = F.when(trimmed.rlike(ZONE_SUFFIX_PATTERN), trimmed).otherwise(F.concat(trimmed, F.lit("Z")))
    return F.when(trimmed.rlike(EVENT_TIME_PATTERN), F.try_to_timestamp(zoned)).cast("timestamp")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp; the session zone is UTC (see `adfunnel.session`)."""
    return F.to_date(ts)


def event_hour(ts: Column) -> Column:
    """Hour of day, 0 to 23, of a timestamp in UTC."""
    return F.hour(ts).cast("int")


def timestamp_literal(value) -> Column:
    """A fixed timestamp from 'yyyy-MM-dd HH:mm:ss[.ffffff]' text (UTC) or a naive UTC datetime."""
    if hasattr(value, "strftime"):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp")
