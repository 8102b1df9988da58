"""Which country each user had, and when.

The user table keeps a user's newest version only.  The history is rebuilt
from the landing lines together with the stored table, and events can then be
credited to the country that their user had at the time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimstream.operators import quality
from dimstream.operators.lookup import fill_unknown
from dimstream.plans.users import KEY, parse_user_feed


def user_country_history(feed: DataFrame, users: DataFrame) -> DataFrame:
    """One row per user and version time, valid until the user's next one.

    Of versions with equal times the stored row wins, as a load replaces only
    with strictly newer ones; then the later landing file, then the later
    line.  Versions without a time are left out.
    """
    clean, _ = quality.split_corrupt(parse_user_feed(feed), [KEY])
    landed = fill_unknown(clean, ["country_code"]).select(
        KEY, "created_at", "country_code",
        F.struct(F.lit(0).alias("stored"), F.col("file_path").alias("text"), F.col("line_no").alias("line")).alias("_rank"),
    )
    stored = fill_unknown(users, ["country_code"]).where(F.col(KEY).isNotNull()).select(
        KEY, "created_at", "country_code",
        F.struct(F.lit(1).alias("stored"), F.col("country_code").alias("text"), F.lit(0).cast("bigint").alias("line")).alias("_rank"),
    )
    versions = (
        landed.unionByName(stored)
        .where(F.col("created_at").isNotNull())
        .groupBy(KEY, "created_at")
        .agg(F.max_by("country_code", "_rank").alias("country_code"))
    )
    following = F.lead("created_at").over(Window.partitionBy(KEY).orderBy("created_at"))
    return versions.select(KEY, "country_code", F.col("created_at").alias("valid_from"), following.alias("valid_to"))


def activity_by_country_at_event_time(events: DataFrame, history: DataFrame) -> DataFrame:
    """Events and distinct users per day and the country valid at the time of
    the event; NULL where no period of the user holds it.

    Periods do not overlap, so the join keeps the number of events.  Pass a
    ``history`` that was stored first: Spark splits a busy user's events over
    tasks only in a join of rows that come straight from their shuffle, not
    from a window.
    """
    periods = history.select(F.col(KEY).alias("_user"), "country_code", "valid_from", "valid_to")
    at = F.col("event_timestamp")
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return (
        events.join(periods, (F.col(KEY) == F.col("_user")) & valid, "left")
        .groupBy("date", "country_code")
        .agg(F.count("event_id").alias("event_count"), F.count_distinct(KEY).alias("users"))
    )
