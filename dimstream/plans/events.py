"""Event analytics over decoded topic messages.

Every function takes decoded events (``dimstream.functions.messages.
decode_messages``) and returns a lazy DataFrame.  Aggregations group on the
raw keys so that Spark's partial aggregation collapses a hot user inside
each map task before anything is shuffled.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimstream.operators import dedup

_DAY = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def parse_day(day: str | dt.date) -> dt.date:
    """Validate a report day given as ``yyyy-MM-dd`` text (or a date).

    Raises ValueError for anything else, so that a day is never read as
    arithmetic or silently turned into NULL.
    """
    if isinstance(day, dt.datetime):
        raise ValueError(f"expected a calendar day, got a timestamp: {day!r}")
    if isinstance(day, dt.date):
        return day
    if not isinstance(day, str) or not _DAY.match(day):
        raise ValueError(f"day must be yyyy-MM-dd text, got {day!r}")
    try:
        return dt.date.fromisoformat(day)
    except ValueError as exc:
        raise ValueError(f"not a valid calendar day: {day!r}") from exc


def utc_instant(text: str) -> F.Column:
    """A timestamp literal for ``yyyy-MM-dd HH:mm:ss`` text read as UTC."""
    return F.lit(text.replace(" ", "T") + "Z").cast("timestamp")


def events_for_day(events: DataFrame, day: str | dt.date) -> DataFrame:
    return events.where(F.col("date") == F.lit(parse_day(day)))


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event id from its earliest delivery (earliest arrival,
    then smaller partition, then smaller offset)."""
    with_id = events.where(F.col("event_id").isNotNull())
    return dedup.earliest_per_key(with_id, ["event_id"], ["arrived_at", "partition", "offset"])


def duplicate_deliveries(events: DataFrame) -> DataFrame:
    return (
        events.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .where(F.col("deliveries") >= 2)
    )


def late_arrivals(events: DataFrame, threshold_seconds: int = 600) -> DataFrame:
    """Per event date: messages, those arriving more than the threshold
    after their event time, and the greatest lateness in seconds."""
    lateness = F.unix_micros("arrived_at") - F.unix_micros("event_timestamp")
    return (
        events.where(F.col("event_timestamp").isNotNull())
        .select("date", lateness.alias("_late"))
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("_late") > threshold_seconds * 1_000_000).alias("late_messages"),
            (F.max("_late") / F.lit(1_000_000.0)).alias("max_lateness_seconds"),
        )
    )


def days_needing_rerun(events: DataFrame, cutoff: str) -> DataFrame:
    """Event dates before the cutoff's day that received messages after the
    cutoff (``yyyy-MM-dd HH:mm:ss``, UTC)."""
    cutoff_ts = utc_instant(cutoff)
    cutoff_day = F.lit(dt.date.fromisoformat(cutoff[:10]))
    return (
        events.where(F.col("date").isNotNull() & (F.col("date") < cutoff_day) & (F.col("arrived_at") > cutoff_ts))
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("messages_after_cutoff"))
    )


def partition_offsets(messages: DataFrame) -> DataFrame:
    """Per topic partition: message count, offset range and arrival range."""
    return messages.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
    )


def daily_event_type_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("date", "event_type").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("event_id").alias("events"),
    )


def daily_active_users(events: DataFrame) -> DataFrame:
    return (
        events.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.count_distinct("user_id").alias("active_users"))
    )


def approx_daily_active_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate per day: fixed memory per group whatever the
    number of users; ``rsd`` is the relative standard deviation."""
    return (
        events.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("active_users"))
    )


def user_activity_summary(events: DataFrame) -> DataFrame:
    return (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("event_id").alias("event_count"),
            F.min("event_timestamp").alias("first_event_at"),
            F.max("event_timestamp").alias("last_event_at"),
            F.count_distinct("event_type").alias("event_types"),
        )
    )


def top_users(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users with the most messages, ties by user id; ``rank``
    runs from 1.  Counting is a partial aggregation and the top ``n`` is
    taken per partition before the final merge."""
    counts = events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("messages"))
    top = counts.orderBy(F.col("messages").desc(), F.col("user_id").asc()).limit(n)
    # The ranking window has no partition key, but it only sees the n rows.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("messages").desc(), F.col("user_id").asc())))
    return ranked.select(F.col("rank").cast("int"), "user_id", "messages")


def user_day_event_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("user_id", "date").agg(F.count("event_id").alias("event_count"))


def unknown_user_events(events: DataFrame, users: DataFrame) -> DataFrame:
    """Per (user, date): messages and events of users absent from the user
    dimension.  Counts are taken before the anti join, which then sees one
    row per user and day."""
    counts = (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "date")
        .agg(F.count(F.lit(1)).alias("messages"), F.count("event_id").alias("events"))
    )
    known = users.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return counts.join(known, "user_id", "left_anti")


def event_type_variants(events: DataFrame) -> DataFrame:
    """Raw event type spellings per normalised type (lower case, outer
    spaces removed), with their message counts; NULL types form their own
    group."""
    normalised = F.lower(F.trim(F.col("event_type")))
    return events.groupBy(normalised.alias("normalized_type"), "event_type").agg(F.count(F.lit(1)).alias("messages"))

