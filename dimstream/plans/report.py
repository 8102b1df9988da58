"""The daily activity report: events counted per user, country name and day.

Plan shape, chosen for very large event volumes with a few hot users:

1. count events per ``(user_id, date)`` first -- a partial aggregation that
   collapses every user, the hottest included, inside each map task;
2. left-join those counts to the user rows (``user_id`` -> country name),
   which is now a join of one row per user and day;
3. sum the counts per ``(user_id, country_name, date)``, which only matters
   when a user is held by several dimension rows.

Step 3 needs no new shuffle: the join output is already clustered by
``user_id``.  The day filter is a plain predicate on ``date``, so over the
stored, date-partitioned events it prunes partitions at the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimstream.operators.lookup import left_lookup, left_lookup_gated
from dimstream.plans.dimensions import user_countries
from dimstream.plans.events import parse_day

REPORT_COLUMNS = ("user_id", "country_name", "date", "event_count")


def user_rows(users: DataFrame, countries: DataFrame) -> DataFrame:
    """``(user_id, country_name)`` for every stored user row, unknown
    countries as ``UNKNOWN``."""
    return user_countries(users, countries).select("user_id", "country_name")


def _per_user_day(events: DataFrame) -> DataFrame:
    return events.groupBy("user_id", "date").agg(F.count("event_id").alias("_n"))


def _finish(joined: DataFrame) -> DataFrame:
    return joined.groupBy("user_id", "country_name", "date").agg(F.sum("_n").cast("bigint").alias("event_count"))


def count_per_user_day(events: DataFrame) -> DataFrame:
    """``events`` (those with an id) per user and date, to be stored and
    added up later by :func:`activity_from_counts`."""
    return _per_user_day(events).withColumnRenamed("_n", "events")


def activity_from_counts(counts: DataFrame, users: DataFrame, countries: DataFrame) -> DataFrame:
    """The report for every day of stored counts; there may be several counts
    for a user and date."""
    total = counts.groupBy("user_id", "date").agg(F.sum("events").alias("_n"))
    return _finish(left_lookup(total, user_rows(users, countries), ["user_id"], ["country_name"]))


def activity_for_days(events: DataFrame, users: DataFrame, countries: DataFrame, days: Column) -> DataFrame:
    """The report for every day where ``days`` holds (a predicate on the
    events' ``date``)."""
    counts = _per_user_day(events.where(days))
    return _finish(left_lookup(counts, user_rows(users, countries), ["user_id"], ["country_name"]))


def daily_user_activity(events: DataFrame, users: DataFrame, countries: DataFrame, day: str | dt.date) -> DataFrame:
    """Events of one day per user and country name.  Redeliveries count
    again; an event with a NULL id counts 0; an event whose user is unknown
    keeps a NULL country name."""
    return activity_for_days(events, users, countries, F.col("date") == F.lit(parse_day(day)))


def daily_user_activity_all(
    events: DataFrame, users: DataFrame, countries: DataFrame, day: str | dt.date
) -> DataFrame:
    """The report with the day test inside the join condition: every event
    of every date is kept and only the day's events get attributes."""
    gate = F.col("date") == F.lit(parse_day(day))
    counts = _per_user_day(events)
    return _finish(left_lookup_gated(counts, user_rows(users, countries), ["user_id"], ["country_name"], gate))


def activity_backfill(events: DataFrame, users: DataFrame, countries: DataFrame) -> DataFrame:
    """The report for every day present in the events."""
    return activity_for_days(events, users, countries, F.col("date").isNotNull())


def activity_on(events: DataFrame, users: DataFrame, countries: DataFrame, days: DataFrame) -> DataFrame:
    """The report for the days listed in ``days`` (column ``date``).

    The list has one row per calendar day at most, so every task can hold it
    and events of other days go before they are counted.
    """
    listed = F.broadcast(days.select("date").distinct())
    counts = _per_user_day(events.join(listed, "date", "left_semi"))
    return _finish(left_lookup(counts, user_rows(users, countries), ["user_id"], ["country_name"]))


def country_daily_activity(events: DataFrame, users: DataFrame, countries: DataFrame) -> DataFrame:
    """Events and distinct users per country name and day, over all days."""
    counts = _per_user_day(events)
    joined = left_lookup(counts, user_rows(users, countries), ["user_id"], ["country_name"])
    return joined.groupBy("date", "country_name").agg(
        F.sum("_n").cast("bigint").alias("event_count"),
        F.count_distinct("user_id").alias("users"),
    )


def enriched_events(events: DataFrame, users: DataFrame, countries: DataFrame) -> DataFrame:
    """Every decoded message with the country code and name of its user."""
    rows = user_countries(users, countries)
    joined = left_lookup(events, rows, ["user_id"], ["country_code", "country_name"])
    return joined.select(
        "partition", "offset", "event_id", "user_id", "event_type", "event_timestamp", "date",
        "country_code", "country_name",
    )
