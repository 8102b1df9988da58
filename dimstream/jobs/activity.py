"""The activity report kept current from newly stored events.

Events are counted once, per user and day, when they arrive.  The counts of each
refresh are stored by themselves and added up in the report, so late messages
count under their own day, and the report of all days needs no event again.  It
takes each user's country from the tables as they stand, days reported before
included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstream.plans.report import activity_from_counts, count_per_user_day
from dimstream.session import new_folder
from dimstream.sinks.tables import quote_name, write_days
from dimstream.streaming.event_store import EventStore


class ActivityCounts:
    """Event counts per user and day of what ``store`` holds, in the catalog
    table ``name``, created if absent.  Each refresh is one partition."""

    def __init__(self, spark: SparkSession, name: str, store: EventStore) -> None:
        self.spark, self.name, self.store = spark, name, store
        if not spark.catalog.tableExists(name):
            spark.sql(
                f"CREATE TABLE {quote_name(name)} (user_id string, `date` date, events bigint, through_batch bigint) "
                f"USING parquet PARTITIONED BY (through_batch) LOCATION '{new_folder(spark, 'counts', name)}'"
            )

    def counted_through(self) -> int:
        """The last batch that is counted, -1 before the first."""
        parts = self.spark.sql(f"SHOW PARTITIONS {quote_name(self.name)}").collect()
        return max([int(row[0].split("=")[1]) for row in parts], default=-1)

    def refresh(self) -> None:
        """Count the events of the batches stored since the last refresh.

        The counts become part of the table once they are all written, so a
        refresh that failed is simply run again."""
        newest, known = self.store.newest_batch(), self.counted_through()
        if newest > known:
            path = new_folder(self.spark, "counts", self.name)
            count_per_user_day(self.store.read(after_batch=known).where(F.col("date").isNotNull())).write.parquet(path)
            self.spark.sql(f"ALTER TABLE {quote_name(self.name)} ADD PARTITION (through_batch = {newest}) LOCATION '{path}'")
            self.spark.catalog.refreshTable(self.name)

    def report(self, users: DataFrame, countries: DataFrame, after_batch: int = -1) -> DataFrame:
        """The activity report of every day counted so far, or only of the days
        with events in batches after a given one."""
        counts = self.spark.table(self.name)
        if after_batch >= 0:
            # One row for each calendar day at most, so every task can hold it.
            days = counts.where(F.col("through_batch") > after_batch).select("date").distinct()
            counts = counts.join(F.broadcast(days), "date", "left_semi")
        return activity_from_counts(counts, users, countries)

    def write_report(self, users: DataFrame, countries: DataFrame, path: str, after_batch: int = -1) -> None:
        """Write that report, partitioned by date.

        While users and countries stay as they are, the days of newly counted
        batches are enough: the other days in ``path`` are left as they are."""
        write_days(self.report(users, countries, after_batch), path)
