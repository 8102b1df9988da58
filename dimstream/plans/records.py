"""All that is held about single users, for requests to see their data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstream.operators.quality import split_corrupt
from dimstream.plans.users import KEY, parse_user_feed

RECORD_COLUMNS = ("source", "user_id", "recorded_at", "country_code", "device", "event_id", "event_type")


def user_records(user_ids: Sequence[str], table: DataFrame, feed: DataFrame, events: DataFrame) -> DataFrame:
    """One row for each record about the users: ``table`` rows, clean landing
    lines of ``feed`` and stored ``events``.

    Each source is filtered by the given ids, so files of stored events whose
    statistics or Bloom filters rule the users out are not read."""
    clean, _ = split_corrupt(parse_user_feed(feed), [KEY])
    missing = F.lit(None).cast("string")
    versions = [
        rows.select(
            F.lit(source).alias("source"), KEY, F.col("created_at").alias("recorded_at"), "country_code", "device",
            missing.alias("event_id"), missing.alias("event_type"),
        )
        for source, rows in (("table", table), ("landing", clean))
    ]
    seen = events.select(
        F.lit("event").alias("source"), KEY, F.col("event_timestamp").alias("recorded_at"), missing.alias("country_code"),
        F.lit(None).cast(table.schema["device"].dataType).alias("device"), "event_id", "event_type",
    )
    asked_for = F.col(KEY).isin(list(user_ids))
    first, second = (v.where(asked_for) for v in versions)
    return first.unionByName(second).unionByName(seen.where(asked_for))
