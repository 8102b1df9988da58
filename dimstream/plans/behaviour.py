"""How users behave: visits, daily conversion and return.

Visits and conversion expect one row per event id (``dimstream.plans.events.
distinct_events``), so that redelivered messages count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MICROS_PER_MINUTE = 60_000_000


def user_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits: a user's events in time order, until one comes more than
    ``gap_minutes`` after the one before.  Events without a user or a time
    belong to no visit.

    Events of one user within one time slot as long as the gap always belong
    together, so they are counted per slot first.  That collapses a very busy
    user before the shuffle; only slots are then put in order.
    """
    gap = gap_minutes * _MICROS_PER_MINUTE
    at = F.unix_micros("event_timestamp")
    slots = (
        events.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
        .groupBy("user_id", F.floor(at / F.lit(gap)).alias("_slot"))
        .agg(
            F.min("event_timestamp").alias("_from"),
            F.max("event_timestamp").alias("_to"),
            F.count(F.lit(1)).alias("_events"),
            F.count_if(F.col("event_type") == "purchase").alias("_purchases"),
        )
    )
    in_order = Window.partitionBy("user_id").orderBy("_slot")
    pause = F.unix_micros("_from") - F.unix_micros(F.lag("_to").over(in_order))
    opened = slots.withColumn("_opens", F.when(pause <= gap, F.lit(0)).otherwise(F.lit(1)))
    return (
        opened.withColumn("_session", F.sum("_opens").over(in_order))
        .groupBy("user_id", "_session")
        .agg(
            F.min("_from").alias("session_start"),
            F.max("_to").alias("session_end"),
            F.sum("_events").alias("events"),
            F.sum("_purchases").alias("purchases"),
        )
        .drop("_session")
    )


def _minute(at: Column) -> Column:
    return F.floor(F.unix_micros(at) / F.lit(_MICROS_PER_MINUTE))


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Per day: users who viewed, those who clicked later that day, and those
    who purchased after such a click.  Every day with an event has a row.

    A user clicked after a view if the last click is later than the first
    view.  A purchase needs a click between the first view and the last
    purchase.  For that the first and last click of each minute are enough,
    which bounds what a busy user sends to the join; only where view and
    purchase fall into one minute, that minute's clicks are looked at one by
    one.  ``events`` is read several times, so it is best stored first.
    """
    keys = ["date", "user_id"]

    def time_of(event_type: str) -> Column:
        return F.when(F.col("event_type") == event_type, F.col("event_timestamp"))

    dated = events.where(F.col("date").isNotNull())
    ends = dated.groupBy(*keys).agg(
        F.min(time_of("view")).alias("_view"),
        F.max(time_of("click")).alias("_click"),
        F.max(time_of("purchase")).alias("_purchase"),
    )
    at, view, purchase = F.col("event_timestamp"), F.col("_view"), F.col("_purchase")
    buyers = ends.where(view < purchase).withColumn("_one_minute", _minute(view) == _minute(purchase))
    clicks = dated.where((F.col("event_type") == "click") & F.col("user_id").isNotNull()).select(*keys, at, _minute(at).alias("_at"))
    per_minute = clicks.groupBy(*keys, "_at").agg(F.min(at).alias("_first"), F.max(at).alias("_last"))
    over_minutes = per_minute.join(buyers.where("not _one_minute"), keys).where((F.col("_last") > view) & (F.col("_first") < purchase))
    within_one = clicks.join(buyers.where("_one_minute").withColumn("_at", _minute(view)), [*keys, "_at"]).where((at > view) & (at < purchase))
    bought = over_minutes.select(*keys).unionByName(within_one.select(*keys)).distinct().withColumn("_bought", F.lit(True))
    known = F.col("user_id").isNotNull()
    return (
        ends.join(bought, keys, "left")
        .groupBy("date")
        .agg(
            F.count_if(known & F.col("_view").isNotNull()).alias("viewed"),
            F.count_if(known & (F.col("_click") > F.col("_view"))).alias("clicked"),
            F.count("_bought").alias("purchased"),
        )
    )


def peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Per UTC day: the greatest number of visits open at one instant, and the
    earliest such instant.  A visit is open from its first event to its last,
    both included.

    The running count is taken in two steps, over the minutes of a day and over
    the instants of a minute, so that no task orders the visits of a whole day.
    """
    day_long = 1440 * _MICROS_PER_MINUTE
    start, end = F.unix_micros("session_start"), F.unix_micros("session_end")
    days = F.sequence(F.floor(start / F.lit(day_long)), F.floor(end / F.lit(day_long)))
    by_day = sessions.select(F.explode(days).alias("_day"), start.alias("_from"), end.alias("_to"))
    opens = by_day.select("_day", F.greatest("_from", F.col("_day") * day_long).alias("_at"), F.lit(1).alias("_change"))
    # It is still open at its last event, and no longer a microsecond later.
    closes = by_day.select("_day", (F.col("_to") + 1).alias("_at"), F.lit(-1).alias("_change"))
    closes = closes.where(F.col("_at") < (F.col("_day") + 1) * day_long)
    minute = F.floor(F.col("_at") / F.lit(_MICROS_PER_MINUTE)).alias("_minute")
    instants = opens.unionAll(closes).groupBy("_day", minute, "_at").agg(F.sum("_change").alias("_change"))

    earlier = Window.partitionBy("_day").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = instants.groupBy("_day", "_minute").agg(F.sum("_change").alias("_change"))
    before = minutes.select("_day", "_minute", F.coalesce(F.sum("_change").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_day", "_minute").orderBy("_at")
    running = instants.select("_day", "_minute", "_at", F.sum("_change").over(within).alias("_open"))
    peak = F.max(F.struct((F.col("_before") + F.col("_open")).alias("n"), (-F.col("_at")).alias("at")))
    return (
        running.join(before, ["_day", "_minute"])
        .groupBy("_day")
        .agg(peak.alias("_peak"))
        .select(
            F.date_from_unix_date(F.col("_day").cast("int")).alias("date"),
            F.col("_peak.n").alias("peak_sessions"),
            F.timestamp_micros(-F.col("_peak.at")).alias("peak_at"),
        )
    )


def user_retention(events: DataFrame) -> DataFrame:
    """Of the users first seen on a day, how many are active so many days later.

    Takes events as decoded: repeated messages change nothing, as a user counts
    once a day."""
    active = events.where(F.col("user_id").isNotNull() & F.col("date").isNotNull()).select("user_id", "date").distinct()
    first = F.min("date").over(Window.partitionBy("user_id"))
    counts = (
        active.select("date", first.alias("first_date"))
        .groupBy("first_date", F.date_diff("date", "first_date").alias("days_later"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    # Everybody is active on the first day.
    new_users = F.max(F.when(F.col("days_later") == 0, F.col("active_users"))).over(Window.partitionBy("first_date"))
    return counts.select("first_date", "days_later", new_users.alias("new_users"), "active_users")
