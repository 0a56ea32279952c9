"""Message parsing: payload bytes to the 28 event fields, event time, validity, stored shape.

A payload is usable when it is one complete JSON object.  Fields are read with a fixed
28-field string schema: a JSON string gives its text, any other JSON value its JSON
text as written (2.50 gives '2.50', {"a": 1.0} itself), an absent member or JSON null gives NULL, unknown members are
ignored.  Broken, truncated, empty and non-object payloads give 28 NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel import schemas as S
from adfunnel.functions.time import event_hour, parse_event_time, utc_date

# Reasons a message is not stored, in the order they are tested.
BAD_PAYLOAD, BAD_TIME, NO_JOB = "bad_payload", "bad_time", "no_job"
REJECT_REASONS = [BAD_PAYLOAD, BAD_TIME, NO_JOB]

ID_COLUMNS = ["partition", "offset"]


STRICT = {"allowSingleQuotes": "false"}
# A member whose value is a bare number: its name with the colon, then the number.
BARE_NUMBER = r'([{,]\s*"(?:[^"\\]|\\.)*"\s*:\s*)(-?[0-9][0-9.eE+-]*)(?=\s*[,}])'
# A bracket outside strings, or all that stands between two of them.
BRACKETS_AND_REST = r'[\[\]{}]|(?:[^\[\]{}"]|"(?:[^"\\]|\\.)*+"?)++'


def _nested_as_text(text: Column) -> Column:
    """The JSON text of an object with every object or array inside it turned into a string that holds it as written."""
    quoted = lambda piece: F.regexp_replace(piece, r'(["\\])', r"\\$1")

    def add(so_far: Column, piece: Column) -> Column:
        before = so_far["depth"]
        after = before + F.when(piece.isin("{", "["), 1).when(piece.isin("}", "]"), -1).otherwise(0)
        mark = F.when((before == 1) & (after == 2), F.concat(F.lit('"'), piece)).when((before == 2) & (after == 1), F.concat(piece, F.lit('"')))
        return F.struct(F.concat(so_far["text"], F.coalesce(mark, F.when(before >= 2, quoted(piece)).otherwise(piece))).alias("text"), after.alias("depth"))

    pieces = F.regexp_extract_all(text, F.lit(BRACKETS_AND_REST), F.lit(0))
    return F.aggregate(pieces, F.struct(F.lit("").alias("text"), F.lit(0).alias("depth")), add, lambda end: end["text"])


def _values_as_text(text: Column) -> Column:
    """The JSON text with numbers, objects and arrays in quotes, so that a field keeps them as they were written."""
    flat = F.when(text.rlike(r':\s*[\[{]'), _nested_as_text(text)).otherwise(text)
    return F.when(text.rlike(r'"\s*:\s*[-0-9\[{]'), F.regexp_replace(flat, BARE_NUMBER, r'$1"$2"')).otherwise(text)


def _closes_early(text: Column) -> Column:
    """True if the object is followed by a bracket that closes the array it is read in.

    Spark's parser stops at the end of the first value.  Only text with a bracket after a brace can end the
    array early; it is read again as a member that another one must follow.
    """
    member = F.from_json(F.concat(F.lit('{"m":'), text, F.lit(',"z":"1"}')), "m map<string,string>, z string", STRICT)
    whole = F.coalesce(member["m"].isNotNull() & (member["z"] == "1"), F.lit(False))
    # Few texts have such a bracket at all, which is much quicker to see than the pattern.
    return F.when(F.contains(text, F.lit("]")) & text.rlike(r"\}\s*\]"), ~whole).otherwise(False)


def decode_payload(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Adds `_is_object` and one string column per event field; `keep` names the columns carried.

    The payload is read as the only element of an array: text that is empty, broken or holds more than one
    value gives no such element.
    """
    keep = messages.columns if keep is None else keep
    text = F.col("value").cast("string")
    alone = F.from_json(F.concat(F.lit("["), _values_as_text(text), F.lit("]")), T.ArrayType(S.EVENT_SCHEMA), STRICT)
    # Generated columns keep later filters from repeating the parsing in their conditions.
    both = F.struct(alone.alias("_found"), _closes_early(text).alias("_cut"))
    parsed = messages.select(*keep, F.inline(F.array(both)))
    event = F.when((F.size("_found") == 1) & ~F.col("_cut"), F.get("_found", F.lit(0)))
    found = parsed.select(*keep, event.alias("_event"))
    return found.select(*keep, F.col("_event").isNotNull().alias("_is_object"), *[F.col(f"_event.{f}").alias(f) for f in S.EVENT_FIELDS])


def parse_events(messages: DataFrame) -> DataFrame:
    """One row per message: partition, offset and the 28 fields as text (ts still text)."""
    return decode_payload(messages, ID_COLUMNS).drop("_is_object")


def with_event_time(parsed: DataFrame) -> DataFrame:
    """Replaces the ts text with the parsed UTC timestamp and adds event_date, its UTC date."""
    ts = parse_event_time(F.col("ts"))
    return parsed.withColumn("ts", ts).withColumn("event_date", utc_date(F.col("ts")))


def derive_event_time(messages: DataFrame) -> DataFrame:
    """One row per message: partition, offset, ts (timestamp, NULL when not valid) and event_date."""
    return with_event_time(parse_events(messages)).select(*ID_COLUMNS, "ts", "event_date")


def classify(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decoded messages with parsed time and `_reject`: the first reason that applies, NULL when storable."""
    decoded = with_event_time(decode_payload(messages, keep))
    reason = (
        F.when(~F.col("_is_object"), F.lit(BAD_PAYLOAD))
        .when(F.col("ts").isNull(), F.lit(BAD_TIME))
        .when(F.col("job_id").isNull(), F.lit(NO_JOB))
    )
    return decoded.withColumn("_reject", reason)


def valid_tracking(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Storable messages in stored shape: `keep` columns, then the 29 raw columns."""
    keep = list(ID_COLUMNS if keep is None else keep)
    kept = classify(messages, keep).where(F.col("_reject").isNull())
    return kept.select(*keep, *S.TRACKING_COLUMNS)


def filter_valid_events(messages: DataFrame) -> DataFrame:
    """Messages that can be stored: one JSON object, a valid time and a job (an empty job_id is kept)."""
    return valid_tracking(messages).select(*ID_COLUMNS, "ts", "event_date", "job_id")


def project_tracking(messages: DataFrame) -> DataFrame:
    """Kept messages as the 29 stored raw columns, identified by partition and offset; nothing deduplicated."""
    return valid_tracking(messages)


def ingest_rejects(messages: DataFrame) -> DataFrame:
    """Rejected messages per reason; every reason appears, with 0 when none was rejected for it."""
    reasons = classify(messages, []).select("_reject")
    counts = reasons.agg(*[F.count_if(F.col("_reject") == r).alias(r) for r in REJECT_REASONS])
    pairs = ", ".join(f"'{r}', `{r}`" for r in REJECT_REASONS)
    return counts.selectExpr(f"stack({len(REJECT_REASONS)}, {pairs}) AS (reason, messages)")


def late_event_profile(messages: DataFrame, period_s: int = 300) -> DataFrame:
    """Per UTC event hour: valid messages, those more than one refresh period late, and the worst lateness."""
    kept = valid_tracking(messages, ["timestamp"])
    lateness = (F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("ts"))) / F.lit(1_000_000.0)
    rows = kept.select(utc_date(F.col("ts")).alias("dates"), event_hour(F.col("ts")).alias("hours"), lateness.alias("lateness"))
    return rows.groupBy("dates", "hours").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("lateness") > period_s).alias("late"),
        F.max("lateness").cast("double").alias("max_lateness_s"),
    )


def repeated_payloads(messages: DataFrame) -> DataFrame:
    """Payloads sent more than once: the first message of each group, the copies and the last arrival."""
    first = F.min(F.struct("timestamp", "partition", "offset"))
    groups = messages.where(F.col("value").isNotNull()).groupBy("value").agg(
        first.alias("_first"), F.count(F.lit(1)).alias("copies"), F.max("timestamp").alias("last_timestamp")
    )
    return groups.where(F.col("copies") >= 2).select(
        F.col("_first.partition").alias("partition"), F.col("_first.offset").alias("offset"), "copies", "last_timestamp"
    )


def stream_positions(messages: DataFrame) -> DataFrame:
    """Per stream partition: first and last offset, record count and latest timestamp."""
    return messages.groupBy("partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.max("timestamp").alias("last_timestamp"),
    )
