"""Fixed schemas of the tracking message, the raw event table, the job dimension and the report."""

from pyspark.sql import types as T

# The 28 string fields of one tracking message, in message order.
EVENT_FIELDS = [
    "create_time", "bid", "bn", "campaign_id", "cd", "custom_track", "de", "dl", "dt", "ev",
    "group_id", "id", "job_id", "md", "publisher_id", "rl", "sr", "ts", "tz", "ua", "uid",
    "utm_campaign", "utm_content", "utm_medium", "utm_source", "utm_term", "v", "vp",
]

# The 27 message fields stored as they are (all but ts, which is stored parsed).
STORED_FIELDS = [f for f in EVENT_FIELDS if f != "ts"]

EVENT_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in EVENT_FIELDS])

RAW_KEY = ["event_date", "ts", "job_id"]
SEQ = "_ingest_seq"

# Columns of the raw event table, in storage order.
TRACKING_COLUMNS = ["event_date", "ts"] + STORED_FIELDS
RAW_COLUMNS = TRACKING_COLUMNS + [SEQ]

RAW_SCHEMA = T.StructType(
    [T.StructField("event_date", T.DateType(), True), T.StructField("ts", T.TimestampType(), True)]
    + [T.StructField(f, T.StringType(), True) for f in STORED_FIELDS]
    + [T.StructField(SEQ, T.LongType(), True)]
)

# Where a stored row stood in its source (a file's name, its split and line; or a stream's partition and offset).
# It orders rows that share an _ingest_seq and is no part of what readers of current rows get.
PLACE = ["_source", "_partition", "_offset"]
STORED_RAW_SCHEMA = T.StructType(
    RAW_SCHEMA.fields + [T.StructField("_source", T.StringType()), T.StructField("_partition", T.LongType()), T.StructField("_offset", T.LongType())]
)

# Records as a stream reader delivers them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("value", T.BinaryType(), True),
])
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]

# When ingest stored each raw row.
ARRIVAL_SCHEMA = T.StructType([T.StructField(SEQ, T.LongType(), True), T.StructField("stored_at", T.TimestampType(), True)])

JOB_COLUMNS = ["group_id", "job_id", "campaign_id", "company_id"]
JOB_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in JOB_COLUMNS])

# Hourly grain of the funnel, before and after the report's renames.
GRAIN = ["job_id", "date", "hour", "publisher_id", "campaign_id", "group_id"]
REPORT_GRAIN = ["job_id", "dates", "hours", "publisher_id", "campaign_id", "group_id"]
REPORT_KEY = REPORT_GRAIN + ["company_id", "sources"]

FUNNEL_MEASURES = ["bid_set", "spend_hour", "clicks", "conversions", "qualified", "unqualified"]
REPORT_MEASURES = [
    "bid_set", "spend_hour", "clicks", "conversion", "qualified_application", "disqualified_application",
]
MEASURE_RENAMES = {
    "date": "dates",
    "hour": "hours",
    "conversions": "conversion",
    "qualified": "qualified_application",
    "unqualified": "disqualified_application",
}

# Report rows as produced by a run (no surrogate id).
REPORT_COLUMNS = REPORT_GRAIN + REPORT_MEASURES + ["company_id", "updated_at", "sources"]
# Report rows as the report table stores them.
STORED_REPORT_COLUMNS = ["id"] + REPORT_GRAIN + REPORT_MEASURES + ["company_id", "updated_at", "sources"]

REPORT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("job_id", T.StringType(), True),
    T.StructField("dates", T.DateType(), True),
    T.StructField("hours", T.IntegerType(), True),
    T.StructField("publisher_id", T.StringType(), True),
    T.StructField("campaign_id", T.StringType(), True),
    T.StructField("group_id", T.StringType(), True),
    T.StructField("bid_set", T.DoubleType(), True),
    T.StructField("spend_hour", T.DoubleType(), True),
    T.StructField("clicks", T.LongType(), True),
    T.StructField("conversion", T.LongType(), True),
    T.StructField("qualified_application", T.LongType(), True),
    T.StructField("disqualified_application", T.LongType(), True),
    T.StructField("company_id", T.StringType(), True),
    T.StructField("updated_at", T.TimestampType(), True),
    T.StructField("sources", T.StringType(), True),
])

# Event types the report counts, matched exactly.
CLICK, CONVERSION, QUALIFIED, UNQUALIFIED = "click", "conversion", "qualified", "unqualified"
COUNTED_TRACKS = [CLICK, CONVERSION, QUALIFIED, UNQUALIFIED]

# Source tag written on every report row.
DEFAULT_SOURCE = "Cassandra"
# Cursor of an empty report.
EMPTY_REPORT_CURSOR = "1998-01-01 23:59:59"
# Default id written for a missing grain id.
MISSING_ID = "0"
