"""A user table of which a load rewrites only the parts that it changes.

Users are dealt out to buckets by a hash of their id, and each bucket is a
partition of a catalog table with a folder of its own.  A load reads the buckets
that its users belong to, writes anew those in which a row changes, and points
each at its new folder.  Files in use are never overwritten.

The table also remembers what it was loaded from: the rows it started with and
the parsed lines of every load.  So a wrong delivery can be withdrawn later: its
users get the rows that the other files give them.

Each bucket changes at once, one after the other.  Work that was cut short can
simply be run again; run one load or withdrawal at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstream.jobs.loads import LoadReport
from dimstream.operators.merge import merge_log
from dimstream.operators.quality import audit_counts
from dimstream.plans import users as U
from dimstream.session import new_folder
from dimstream.sinks.tables import quote_name, stage, stage_counted
from dimstream.sources.tables import USER_COLUMNS, USER_TABLE_SCHEMA

#: Buckets of a new table.  A bucket should fill a file or a few.
BUCKETS = 32
BUCKETS_PROPERTY = "dimstream.buckets"
STORED_SCHEMA = f"{USER_TABLE_SCHEMA}, bucket int"
PARSED_SCHEMA = f"file_path string, line_no bigint, {USER_TABLE_SCHEMA}, corrupt_record string, line string"


class UserTable:
    """The user table ``name`` of the session's catalog, created if absent.

    Every load first deletes the users of country ``purge_code``.  The number of
    ``buckets`` is fixed when the table is created."""

    def __init__(self, spark: SparkSession, name: str, purge_code: str | None = "IN", buckets: int = BUCKETS) -> None:
        self.spark, self.name, self.purge_code = spark, name, purge_code
        self._start, self._loads, self._withdrawn = f"{name}_start", f"{name}_loads", f"{name}_withdrawn"
        self._create(self._start, STORED_SCHEMA, "PARTITIONED BY (bucket)")
        self._create(self._loads, f"{PARSED_SCHEMA}, load_no bigint", "PARTITIONED BY (load_no)")
        self._create(self._withdrawn, "delivery string")
        self._create(name, STORED_SCHEMA, f"PARTITIONED BY (bucket) TBLPROPERTIES ('{BUCKETS_PROPERTY}' = '{buckets}')")
        properties = spark.sql(f"SHOW TBLPROPERTIES {quote_name(name)}").where(F.col("key") == BUCKETS_PROPERTY)
        self.buckets = int(properties.collect()[0]["value"])

    def _create(self, name: str, schema: str, clauses: str = "") -> None:
        if not self.spark.catalog.tableExists(name):
            location = new_folder(self.spark, "tables", name)
            self.spark.sql(f"CREATE TABLE {quote_name(name)} ({schema}) USING parquet LOCATION '{location}' {clauses}")

    def _parts(self, name: str) -> list[int]:
        """The partition numbers of a table, from the catalog."""
        return sorted(int(r[0].split("=")[1]) for r in self.spark.sql(f"SHOW PARTITIONS {quote_name(name)}").collect())

    def _bucket(self) -> Column:
        """The bucket of a row.  Rows without an id are spread by their values."""
        by_values = F.pmod(F.xxhash64("created_at", "country_code", "device"), F.lit(self.buckets)).cast("int")
        return F.when(F.col(U.KEY).isNull(), by_values).otherwise(self._bucket_of_id())

    def _bucket_of_id(self) -> Column:
        return F.pmod(F.xxhash64(U.KEY), F.lit(self.buckets)).cast("int")

    def _numbers(self, rows: DataFrame, bucket: Column) -> set[int]:
        """The buckets that the rows belong to, at most all of the table."""
        return {r[0] for r in rows.select(bucket).distinct().collect()}

    def _held(self, name: str, buckets: set[int]) -> DataFrame:
        """The rows in some buckets; no other folder is read."""
        return self.spark.table(name).where(F.col("bucket").isin(sorted(buckets))).select(*USER_COLUMNS)

    def read(self) -> DataFrame:
        """All users, as last loaded."""
        return self.spark.table(self.name).select(*USER_COLUMNS)

    def _point(self, name: str, buckets: set[int], root: str, written: set[int]) -> None:
        """Take ``buckets`` from the folder ``root``, which has rows for those ``written``."""
        table, present = quote_name(name), set(self._parts(name))
        for b in sorted(buckets & written & present):
            self.spark.sql(f"ALTER TABLE {table} PARTITION (bucket = {b}) SET LOCATION '{root}/bucket={b}'")
        new = " ".join(f"PARTITION (bucket = {b}) LOCATION '{root}/bucket={b}'" for b in sorted(written - present))
        if new:
            self.spark.sql(f"ALTER TABLE {table} ADD {new}")
        gone = ", ".join(f"PARTITION (bucket = {b})" for b in sorted((buckets & present) - written))
        if gone:
            self.spark.sql(f"ALTER TABLE {table} DROP {gone}")
        self.spark.catalog.refreshTable(name)

    def _write(self, rows: DataFrame) -> tuple[str, set[int]]:
        """Write rows to a fresh folder; return it and the buckets in it."""
        root = new_folder(self.spark, "tables", self.name)
        numbered = rows.select(*USER_COLUMNS, self._bucket().alias("bucket"))
        numbered.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(root)
        stored = self.spark.read.schema(STORED_SCHEMA).parquet(root)
        return root, self._numbers(stored, F.col("bucket"))

    def start_from(self, rows: DataFrame) -> None:
        """Make ``rows`` the contents of the table and forget earlier loads,
        which can't be withdrawn any more.  ``start_from(read())`` keeps the
        contents and bounds what later withdrawals have to go through."""
        root, written = self._write(rows)
        for number in self._parts(self._loads):
            self.spark.sql(f"ALTER TABLE {quote_name(self._loads)} DROP PARTITION (load_no = {number})")
        for name in (self._start, self.name):
            self._point(name, set(range(self.buckets)), root, written)

    def withdrawn(self) -> list[str]:
        """The beginnings of the paths of withdrawn files: a short list, as
        people make it."""
        return sorted({r[0] for r in self.spark.table(self._withdrawn).collect()})

    def _not_withdrawn(self, lines: DataFrame) -> DataFrame:
        for delivery in self.withdrawn():
            lines = lines.where(~F.startswith("file_path", F.lit(delivery)))
        return lines

    def load(self, feed: DataFrame) -> LoadReport:
        """Load landing lines ``(file_path, line_no, line)`` by the rules of
        :func:`dimstream.plans.users.plan_user_load`, without withdrawn files."""
        path = new_folder(self.spark, "staged", "user_feed")
        lines = U.parse_user_feed(self._not_withdrawn(feed), keep_line=True)
        parsed, audit = stage_counted(lines, path, audit_counts([U.KEY]))
        number = max(self._parts(self._loads), default=0) + 1
        self.spark.sql(f"ALTER TABLE {quote_name(self._loads)} ADD PARTITION (load_no = {number}) LOCATION '{path}'")
        self.spark.catalog.refreshTable(self._loads)

        keyed = parsed.where(F.col(U.KEY).isNotNull())
        to_purge = self.read().where(F.col("country_code") == F.lit(self.purge_code))
        touched = self._numbers(keyed, self._bucket_of_id()) | self._numbers(to_purge, self._bucket())
        plan = U.plan_user_load(parsed, self._held(self.name, touched), self.purge_code)
        # The log of changes is about users, so rows without an id come on top.
        changed = self._changed(plan.changes) | self._numbers(to_purge.where(F.col(U.KEY).isNull()), self._bucket())
        if changed:
            some = keyed.where(self._bucket_of_id().isin(sorted(changed)))
            after = U.plan_user_load(some, self._held(self.name, changed), self.purge_code).table
            self._point(self.name, changed, *self._write(after))
        rejects = new_folder(self.spark, "rejects", "user_feed")
        plan.rejects.write.parquet(rejects)
        return LoadReport(table=self.read(), audit=audit, rejects_path=rejects)

    def _changed(self, log: DataFrame) -> set[int]:
        """The buckets of the users that are not as before, by a log of changes."""
        return self._numbers(log.where("change <> 'unchanged'"), self._bucket_of_id())

    def withdraw(self, delivery: str) -> set[int]:
        """Undo the loading of all files whose path starts with ``delivery``,
        as if they had never arrived, and keep them out of later loads.  Returns
        the buckets that were written anew.

        The loads are repeated without those files, for their users only."""
        if delivery not in self.withdrawn():
            self.spark.createDataFrame([(delivery,)], "delivery string").write.insertInto(self._withdrawn)
            self.spark.catalog.refreshTable(self._withdrawn)
        loads = self.spark.table(self._loads)
        theirs = loads.where(F.startswith("file_path", F.lit(delivery)) & F.col(U.KEY).isNotNull())
        users = stage(theirs.select(U.KEY).distinct(), new_folder(self.spark, "withdrawn_users"))
        buckets = self._numbers(users, self._bucket_of_id())
        if not buckets:
            return set()
        rows = self._held(self._start, buckets).join(users, U.KEY, "left_semi")
        for number in self._parts(self._loads):
            lines = self._not_withdrawn(loads.where(F.col("load_no") == number)).join(users, U.KEY, "left_semi")
            rows = stage(U.plan_user_load(lines, rows, self.purge_code).table, new_folder(self.spark, "staged", "users"))

        row = F.struct(*USER_COLUMNS)
        before = self._held(self.name, buckets).join(users, U.KEY, "left_semi").select(row.alias("before"))
        both = before.unionByName(rows.select(row.alias("after")), allowMissingColumns=True)
        changed = self._changed(merge_log(both, U.KEY))
        if changed:
            others = self._held(self.name, changed).join(users, U.KEY, "left_anti").select(*USER_COLUMNS)
            again = rows.where(self._bucket_of_id().isin(sorted(changed))).select(*USER_COLUMNS)
            self._point(self.name, changed, *self._write(others.unionByName(again)))
        return changed
