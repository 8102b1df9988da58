"""Decoding topic messages into typed events, and encoding events back.

A message's ``value`` is UTF-8 JSON of one object with the fields
``event_id``, ``user_id``, ``event_type`` and ``event_timestamp``.  Decoding
is all-or-nothing: a NULL value, text that is not exactly one object, or a
field that cannot be typed gives all-NULL event columns, so that every
message still yields one row.  The same expressions serve batch and
streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimstream.functions import json_text as J

EVENT_COLUMNS = ("event_id", "user_id", "event_type", "event_timestamp")

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


EVENT_FIELDS = (
    J.JsonField("event_id", "$.event_id", "text"),
    J.JsonField("user_id", "$.user_id", "text"),
    J.JsonField("event_type", "$.event_type", "text"),
    J.JsonField("event_timestamp", "$.event_timestamp", "timestamp"),
)


def decode_messages(
    messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset"), with_status: bool = False
) -> DataFrame:
    """One row per message: the ``keep`` columns, ``arrived_at`` (the broker
    timestamp), the four event columns and their UTC ``date``; with
    ``with_status`` also a boolean ``decoded``.

    ``messages`` needs a binary or string ``value`` and a ``timestamp``
    column, as a Kafka source or the stored topic table provides.
    """
    base = messages.select(*keep, F.col("timestamp").alias("arrived_at"), F.col("value").cast("string").alias("__text"))
    decoded = J.read_json_fields(base, "__text", EVENT_FIELDS, ok="decoded")
    return decoded.select(
        *keep,
        "arrived_at",
        *EVENT_COLUMNS,
        utc_date(F.col("event_timestamp")).alias("date"),
        *(["decoded"] if with_status else []),
    )


def message_rejects(messages: DataFrame) -> DataFrame:
    """Messages that do not decode, with the reason ``null_value`` or
    ``malformed`` and the value as text for inspection or replay."""
    base = messages.select(
        "partition", "offset", F.col("timestamp").alias("arrived_at"), F.col("value").cast("string").alias("value_text")
    )
    checked = J.read_json_fields(base, "value_text", EVENT_FIELDS, ok="decoded")
    reason = F.when(F.col("value_text").isNull(), F.lit("null_value")).otherwise(F.lit("malformed"))
    return checked.where(~F.col("decoded")).select(
        "partition", "offset", "arrived_at", "value_text", reason.alias("reason")
    )


#: The event fields with the time as plain text, whatever it says.
_FIELDS_WITH_TIME_TEXT = (*EVENT_FIELDS[:3], J.JsonField("_time", "$.event_timestamp", "string"))


def repair_day_first(messages: DataFrame) -> DataFrame:
    """Undecodable messages whose only fault is a time written day first, as
    ``dd/MM/yyyy HH:mm:ss``, decoded with that time read as UTC.

    A message with such a time never decodes as it stands, so one pass over
    the messages finds them.
    """
    base = messages.select(
        "partition", "offset", F.col("timestamp").alias("arrived_at"), F.col("value").cast("string").alias("__text")
    )
    read = J.read_json_fields(base, "__text", _FIELDS_WITH_TIME_TEXT, ok="decoded").where("decoded")
    day_first = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}:\d{2}:\d{2})\z"
    time = J.iso_timestamp(F.regexp_replace("_time", day_first, "$3-$2-$1T$4"))
    repaired = read.where(F.col("_time").rlike(day_first)).withColumn("event_timestamp", time)
    return repaired.where(F.col("event_timestamp").isNotNull()).select(
        "partition", "offset", "arrived_at", *EVENT_COLUMNS, utc_date(F.col("event_timestamp")).alias("date")
    )


# Six fraction digits and an explicit UTC zone, so that encoding keeps every
# microsecond and decoding does not depend on any time zone setting.
_JSON_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def encode_events(events: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Serialise events into ``key`` (user id as UTF-8) and ``value`` (UTF-8
    JSON) binary columns, ready for a Kafka or file sink."""
    payload = F.to_json(F.struct(*[F.col(c) for c in EVENT_COLUMNS]), _JSON_WRITE_OPTIONS)
    return events.select(
        *keep,
        F.encode(F.col("user_id"), "UTF-8").alias("key"),
        F.encode(payload, "UTF-8").alias("value"),
    )
