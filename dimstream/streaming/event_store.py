"""An event table whose stored rows can be deleted and merged while the
ingestion goes on.

The file sink of a stream keeps a log of its own files, so nobody else may
touch them.  Here every micro-batch is written to a fresh folder, partitioned by
date, and then becomes part of a catalog table in one ``ALTER TABLE ... ADD
PARTITION``.  A partition is the rows of one date from a range of batches,
``first_batch`` to ``last_batch``:

* A batch adds partitions of its own number.  One that is replayed after a
  failure finds that number taken and adds nothing.
* Deleting rows writes the partitions that hold such rows anew and points each
  at its new folder.
* Merging small files adds one partition for the whole range of batches.  From
  that moment readers skip the partitions within its range, which then go.

So each change of a partition is one catalog change, the ingestion never waits,
and work that was cut short can simply be run again.  Run one deletion or
merge at a time.  Folders no longer in use stay where they are until someone
removes them, as readers may still be in them.

Files carry Bloom filters on ``user_id``, so a search for few users skips the
row groups without them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimstream.functions.messages import EVENT_COLUMNS
from dimstream.session import new_folder
from dimstream.sinks.tables import quote_name, stage

RANGE = ("first_batch", "last_batch")
PARTITION = ("date", *RANGE)
STORE_SCHEMA = "event_id string, user_id string, event_type string, event_timestamp timestamp, date date, first_batch bigint, last_batch bigint"
#: Table property with the newest batch, kept when its rows are all deleted.
NEWEST = "dimstream.newest_batch"
#: Files are merged up to about this size.
FILE_BYTES = 128 << 20
USER_FILTER = "parquet.bloom.filter.enabled#user_id"


@dataclass(frozen=True)
class Slice:
    """One partition: the rows of a date from a range of batches."""

    date: str | None
    first_batch: int
    last_batch: int

    def spec(self) -> str:
        date = "NULL" if self.date is None else f"DATE'{self.date}'"
        return f"PARTITION (`date` = {date}, first_batch = {self.first_batch}, last_batch = {self.last_batch})"

    def folder(self, root: str) -> str:
        date = self.date or "__HIVE_DEFAULT_PARTITION__"
        return f"{root}/date={date}/first_batch={self.first_batch}/last_batch={self.last_batch}"

    def within(self, other: Slice) -> bool:
        inside = other.first_batch <= self.first_batch and self.last_batch <= other.last_batch
        return inside and self.date == other.date and self != other

    def rows(self) -> Column:
        same = [F.col(c) == getattr(self, c) for c in RANGE]
        return F.col("date").eqNullSafe(F.lit(self.date).cast("date")) & same[0] & same[1]


class EventStore:
    """The event table ``name`` of the session's catalog, created if absent.

    Feed it from one stream, with one checkpoint: batches are told apart by
    their number."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.name = spark, name
        self._table = quote_name(name)
        if not spark.catalog.tableExists(name):
            spark.sql(
                f"CREATE TABLE {self._table} ({STORE_SCHEMA}) USING parquet PARTITIONED BY (`date`, first_batch, last_batch) "
                f"LOCATION '{new_folder(spark, 'events', name)}'"
            )

    def slices(self) -> list[Slice]:
        """All partitions, a few for each date, from the catalog."""
        found = []
        for row in self.spark.sql(f"SHOW PARTITIONS {self._table}").collect():
            values = dict(part.split("=", 1) for part in row[0].split("/"))
            date = None if values["date"] in ("null", "__HIVE_DEFAULT_PARTITION__") else values["date"]
            found.append(Slice(date, int(values["first_batch"]), int(values["last_batch"])))
        return found

    def _outdated(self) -> list[Slice]:
        """Partitions that a merged one has taken the place of."""
        slices = self.slices()
        merged: dict[str | None, list[Slice]] = {}
        for s in slices:
            if s.first_batch < s.last_batch:
                merged.setdefault(s.date, []).append(s)
        return [s for s in slices if any(s.within(m) for m in merged.get(s.date, ()))]

    def _rows(self) -> DataFrame:
        rows = self.spark.table(self.name)
        for old in self._outdated():
            rows = rows.where(~old.rows())
        return rows

    def read(self, after_batch: int = -1) -> DataFrame:
        """The stored events, or those of the batches after a given one.

        A filter on ``date`` reads only its folders, and so does
        ``after_batch`` with those of newer batches."""
        rows = self._rows()
        if after_batch >= 0:
            rows = rows.where(F.col("first_batch") > after_batch)
        return rows.select(*EVENT_COLUMNS, "date")

    def newest_batch(self) -> int:
        """The number of the last batch that was stored, -1 before the first."""
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {self._table}").where(F.col("key") == NEWEST).collect()
        return max([int(p["value"]) for p in properties] + [s.last_batch for s in self.slices()], default=-1)

    def _add(self, slices: list[Slice], root: str) -> None:
        if slices:
            parts = " ".join(f"{s.spec()} LOCATION '{s.folder(root)}'" for s in slices)
            self.spark.sql(f"ALTER TABLE {self._table} ADD {parts}")
            self.spark.catalog.refreshTable(self.name)

    def _drop(self, slices: list[Slice]) -> None:
        if slices:
            self.spark.sql(f"ALTER TABLE {self._table} DROP IF EXISTS {', '.join(s.spec() for s in slices)}")
            self.spark.catalog.refreshTable(self.name)

    def _written(self, rows: DataFrame) -> tuple[str, list[Slice]]:
        """Write rows to a fresh folder; return it and the partitions in it."""
        root = new_folder(self.spark, "events", self.name)
        rows.write.partitionBy(*PARTITION).option(USER_FILTER, "true").parquet(root)
        stored = self.spark.read.schema(STORE_SCHEMA).parquet(root)
        return root, _slices_of(stored)

    def append(self, events: DataFrame, batch_id: int, audit: dict[str, Column] | None = None) -> dict[str, int]:
        """Store the rows of one micro-batch, all at once or, if a batch of
        this number is there already, not at all.

        The rows of a date are gathered first, so that a batch adds few files
        to it; a very large date is still written by several tasks.  ``audit``
        names aggregates over ``events``, which may have further columns for
        them.  They are taken while the rows are written, and returned."""
        if batch_id <= self.newest_batch():
            return {}
        observed = Observation()
        if audit:
            events = events.observe(observed, *[value.alias(name) for name, value in audit.items()])
        numbered = events.select(*EVENT_COLUMNS, "date", *[F.lit(batch_id).cast("bigint").alias(c) for c in RANGE])
        root, slices = self._written(numbered.hint("rebalance", "date"))
        self._add(slices, root)
        return observed.get if audit else {}

    def ingest(
        self,
        events: DataFrame,
        checkpoint: str,
        trigger: dict | None = None,
        audit: dict[str, Column] | None = None,
        after_batch: Callable[[int, dict[str, int]], None] | None = None,
    ) -> StreamingQuery:
        """Start storing a stream of decoded events.  ``after_batch`` gets the
        number of every batch that was stored, and its ``audit`` (see
        :meth:`append`)."""

        def store(batch: DataFrame, batch_id: int) -> None:
            counts = self.append(batch, batch_id, audit)
            if after_batch is not None:
                after_batch(batch_id, counts)

        writer = events.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def _of_dates(self, dates: set[str | None]) -> DataFrame:
        """The rows of some dates; only their folders are read."""
        known = F.col("date").isin([F.lit(d).cast("date") for d in sorted(dates - {None})])
        return self._rows().where(known | F.col("date").isNull() if None in dates else known)

    def erase_users(self, users: DataFrame) -> list[Slice]:
        """Delete the stored events of users, whose ``user_id`` are given;
        return the partitions that held some.

        Rows without a ``user_id`` stay.  Only partitions with rows to delete
        are written anew.  Erasing the same users again changes nothing."""
        erased = stage(users.select("user_id").where("user_id is not null").distinct(), new_folder(self.spark, "erased_users"))
        rows = self._rows()
        held = stage(
            rows.join(erased, "user_id", "left_semi").select(*PARTITION).distinct(), new_folder(self.spark, "held_slices")
        )
        touched = _slices_of(held)
        if not touched:
            return []
        # Matching with nulls as values keeps the partitions without a date.
        same = [F.col(f"_{c}").eqNullSafe(F.col(c)) for c in PARTITION]
        marks = held.select(*[F.col(c).alias(f"_{c}") for c in PARTITION])
        # The marks are a few for each date, so every task can hold them.
        kept = self._of_dates({s.date for s in touched}).join(F.broadcast(marks), same, "left_semi")
        kept = kept.join(erased, "user_id", "left_anti")
        root, left = self._written(kept.select(*rows.columns))
        self.spark.sql(f"ALTER TABLE {self._table} SET TBLPROPERTIES ('{NEWEST}' = '{self.newest_batch()}')")
        for s in left:
            self.spark.sql(f"ALTER TABLE {self._table} {s.spec()} SET LOCATION '{s.folder(root)}'")
        self._drop([s for s in touched if s not in set(left)])
        self.spark.catalog.refreshTable(self.name)
        return touched

    def files(self) -> DataFrame:
        """One row for each stored file: its partition, ``path`` and ``bytes``."""
        meta = [F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("bytes")]
        return self._rows().select(*PARTITION, *meta).distinct()

    def compact(self, file_bytes: int = FILE_BYTES, through_batch: int | None = None) -> int:
        """Merge the small files of each date; return how many partitions
        were written.

        Neighbouring ranges of batches are put together up to ``file_bytes``.
        Dates whose files could not become fewer are left as they are, and so
        are batches after ``through_batch``, for readers that still want them
        apart."""
        self._drop(self._outdated())
        through = F.lit(True) if through_batch is None else F.col("last_batch") <= through_batch
        sizes = self.files().where(through).groupBy(*PARTITION).agg(F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"))
        # One row for each partition and date: small, whatever the events are.
        before = "coalesce(sum(bytes) over (partition by date order by first_batch rows between unbounded preceding and 1 preceding), 0)"
        binned = sizes.withColumn("bin", F.floor(F.expr(before) / file_bytes))
        merged = binned.groupBy("date", "bin").agg(
            F.min("first_batch").alias("_first"), F.max("last_batch").alias("_last"), F.sum("files").alias("files"),
            F.ceil(F.sum("bytes") / file_bytes).alias("_files"),
        )
        plan = stage(
            merged.where("files > _files").select(F.col("date").alias("_date"), "_first", "_last", "_files"),
            new_folder(self.spark, "compaction"),
        )
        dates = {row[0] for row in plan.select(F.col("_date").cast("string")).distinct().collect()}
        if not dates:
            return 0
        inside = F.col("date").eqNullSafe(F.col("_date")) & F.col("first_batch").between(F.col("_first"), F.col("_last"))
        rows = self._of_dates(dates).join(F.broadcast(plan), inside)
        part = F.pmod(F.xxhash64("event_id", "user_id", "event_timestamp"), F.col("_files"))
        rows = rows.repartition("_date", "_first", part).select(
            *EVENT_COLUMNS, "date", F.col("_first").alias("first_batch"), F.col("_last").alias("last_batch")
        )
        root, slices = self._written(rows)
        present = set(self.slices())
        # A range that was one partition before has its folder replaced.
        for s in slices:
            if s in present:
                self.spark.sql(f"ALTER TABLE {self._table} {s.spec()} SET LOCATION '{s.folder(root)}'")
        self._add([s for s in slices if s not in present], root)
        self.spark.catalog.refreshTable(self.name)
        self._drop(self._outdated())
        return len(slices)


def _slices_of(rows: DataFrame) -> list[Slice]:
    """The partitions that the rows belong to, a few for each date."""
    found = rows.select(F.col("date").cast("string").alias("date"), *RANGE).distinct().collect()
    return [Slice(r.date, r.first_batch, r.last_batch) for r in found]
